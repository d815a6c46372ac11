"""Finding pairs of records that describe the same thing although they differ in places.

Pairs are only formed among records that agree in one of several groups of details (blocks). How much
an agreement tells depends on how common the value is, which is counted over all records. How often
true pairs agree in each detail, and how many there are, is learned from the pairs themselves: the
number of chance agreements is known from the counts, and whatever goes beyond is put down to true
pairs (expectation maximisation). No known pairs are needed.
"""

from dataclasses import dataclass
from functools import reduce

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.session import cut_lineage

BLOCK_ROWS = 100
DIFFERENT, NEAR, EQUAL, UNKNOWN = 0, 1, 2, 3


@dataclass(frozen=True)
class Detail:
    """A column to compare. Numbers that differ by at most ``near`` count as nearly equal. A detail
    that follows from another one is left out where that is known on both sides (``unless``)."""
    name: str
    near: int = 0
    unless: str = None


def with_frequencies(records: DataFrame, details) -> DataFrame:
    """``records`` with ``f_<detail>``, the share of the records with a value that have this one."""
    values = F.array(*(F.struct(F.lit(i).alias("detail"), F.when(F.col(d.name).isNotNull(), F.xxhash64(d.name)).alias("value")) for i, d in enumerate(details)))
    # Written out once, so that the joins below read plain shuffles and can split a common value.
    counts = cut_lineage(records.select(F.inline(values)).where("value IS NOT NULL").groupBy("detail", "value").agg(F.count(F.lit(1)).alias("n")))
    totals = dict(counts.groupBy("detail").agg(F.sum("n")).collect())
    for i, d in enumerate(details):
        share = counts.where(F.col("detail") == i).select("value", (F.col("n") / totals.get(i, 1)).alias(f"f_{d.name}"))
        records = records.join(share, F.xxhash64(d.name) == F.col("value"), "left").drop("value")
    return records


def candidate_pairs(records: DataFrame, key: str, details, blocks) -> DataFrame:
    """Pairs of records, as structs ``a`` and ``b`` with the smaller key first, that agree in all the
    details of a block. Where more than ``BLOCK_ROWS`` records do, they must agree in all other
    details too, but for the ones that are least often equal in ``blocks``."""
    columns = [c for c in records.columns if c != key]
    found = []
    for i, block in enumerate(blocks):
        known = reduce(lambda a, b: a & b, (F.col(c).isNotNull() for c in block))
        rows = records.where(known).select(F.xxhash64(F.lit(i), *block).alias("block"), F.struct(key, *columns).alias("r"))
        sizes = cut_lineage(rows.groupBy("block").agg(F.count(F.lit(1)).alias("n")).where("n > 1"))
        others = [f"r.{d.name}" for d in details if d.name not in block]
        large = F.when(F.col("n") > BLOCK_ROWS, F.xxhash64(*others)).otherwise(0)
        found.append(rows.join(sizes, "block").select("block", large.alias("rest"), "r"))
    members = cut_lineage(reduce(DataFrame.unionByName, found))
    a, b = (members.withColumnRenamed("r", side) for side in "ab")
    pairs = a.join(b, ["block", "rest"]).where(F.col(f"a.{key}") < F.col(f"b.{key}"))
    return pairs.withColumns({"id_a": F.col(f"a.{key}"), "id_b": F.col(f"b.{key}")}).dropDuplicates(["id_a", "id_b"])


def _compared(pairs: DataFrame, details) -> DataFrame:
    """``id_a, id_b, pattern, chance``: how each detail compares, as base-4 digits, and the logarithm
    of the chance that two records picked at random compare so."""
    pattern, chance = F.lit(0), F.lit(0.0)
    for i, d in enumerate(details):
        a, b = F.col(f"a.{d.name}"), F.col(f"b.{d.name}")
        known = a.isNotNull() & b.isNotNull()
        if d.unless:
            known &= F.col(f"a.{d.unless}").isNull() | F.col(f"b.{d.unless}").isNull()
        near = F.abs(a - b) <= d.near if d.near else F.lit(False)
        level = F.when(~known, UNKNOWN).when(a == b, EQUAL).when(near, NEAR).otherwise(DIFFERENT)
        share = F.greatest(F.col(f"a.f_{d.name}"), F.col(f"b.f_{d.name}"))
        close = F.least(2 * d.near * share, F.lit(0.9))
        of = F.when(level == EQUAL, share).when(level == NEAR, close).when(level == DIFFERENT, F.greatest(1 - share - close, F.lit(0.01)))
        pattern, chance = pattern + level * 4 ** i, chance + F.coalesce(F.ln(of), F.lit(0.0))
    return pairs.select("id_a", "id_b", pattern.alias("pattern"), chance.alias("chance"))


def _learn(pattern: np.ndarray, chance: np.ndarray, count: np.ndarray, n_details: int, n_pairs: float):
    """The number of true pairs and how often each detail of theirs is different, near or equal."""
    levels = (pattern[:, None] >> (2 * np.arange(n_details))) & 3
    rates = np.tile([0.04, 0.06, 0.9, 1.0], (n_details, 1))
    true = max(count.sum() / 10, 1.0)
    for _ in range(200):
        fits = np.log(true) + np.log(rates[np.arange(n_details), levels]).sum(axis=1)
        odds = fits - np.log(n_pairs) - chance
        weight = count / (1 + np.exp(-np.clip(odds, -500, 500)))
        before, true = true, max(weight.sum(), 1e-9)
        for k in range(3):
            # One pair more at each level, so that no rate becomes 0.
            rates[:, k] = ((levels == k) * weight[:, None]).sum(axis=0) + 1
        rates[:, :3] /= rates[:, :3].sum(axis=1, keepdims=True)
        if abs(true - before) < 1e-6 * true:
            break
    return true, rates


def link_records(records: DataFrame, key: str, details, blocks, least: float = 0.5) -> DataFrame:
    """``id_a, id_b, match_probability`` of all pairs that are at least as probable as ``least``.

    ``records`` has one row for each ``key`` and a column for each detail; NULL is no evidence.
    """
    details = list(details)
    records = cut_lineage(with_frequencies(cut_lineage(records.select(key, *(d.name for d in details))), details))
    pairs = cut_lineage(_compared(candidate_pairs(records, key, details, blocks), details))
    n = records.count()
    # At most one row for each pattern and tenth of the logarithm: it does not grow with the records.
    seen = pairs.groupBy("pattern", F.round("chance", 1).alias("chance")).agg(F.count(F.lit(1)).alias("n")).toPandas()
    true, rates = _learn(*(seen[c].to_numpy() for c in ("pattern", "chance", "n")), len(details), max(n * (n - 1) / 2, 1.0))
    fits = F.lit(float(np.log(true) - np.log(max(n * (n - 1) / 2, 1.0))))
    for i in range(len(details)):
        logs = F.array(*(F.lit(float(x)) for x in np.log(rates[i])))
        fits = fits + F.get(logs, F.shiftright("pattern", 2 * i).bitwiseAND(F.lit(3)))
    probability = 1 / (1 + F.exp(F.col("chance") - fits))
    return pairs.select("id_a", "id_b", probability.alias("match_probability")).where(F.col("match_probability") >= least)
