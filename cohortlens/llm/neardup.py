"""Near-duplicate documents by SuperMinHash signatures, banding and verification.

1. Each text becomes its set of distinct word shingles (64-bit hashes). Documents with equal
   sets form a class; one member stands for the class from here on.
2. Signature bands put likely duplicates into common buckets. Each bucket elects a hub, the
   member that shares most buckets with others, so lightly edited copies find the text that
   they were made from.
3. Every member is compared with its hub on the full sets: one comparison per member, however
   large the bucket. Links are grouped into components.
4. Members of one hub that are still in different components are compared with each other,
   in blocks of bounded size, so no link is lost and no list of all pairs is ever written.

With 32 bands of 4 places, two texts of similarity 0.8 share no bucket with a probability of
5e-8. Everything that is linked is confirmed on full sets.
"""

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.llm.storage import keep
from cohortlens.llm.superminhash import signatures
from cohortlens.llm.words import chunks, mix, word_hashes
from cohortlens.operators.components import connected_components

BANDS, ROWS = 32, 4
BLOCK = 256                                       # members compared at once on one side


def shingle_sets(column, size: int) -> Iterator[list[np.ndarray]]:
    """For each run of texts, the sorted distinct hashes of their ``size``-word shingles; a text
    with fewer words is one shingle, and one without words has none."""
    for first, end, data, offsets in chunks(column):
        words, start = word_hashes(data, offsets)
        sets = []
        for i in range(end - first):
            own = words[start[i]:start[i + 1]]
            n = max(1, len(own) - size + 1) if len(own) else 0
            got = np.full(n, len(own[:size]), np.uint64)
            for k in range(min(size, len(own))):
                got = mix(got * np.uint64(0x2545F4914F6CDD1D) + own[k:k + n])
            sets.append(np.unique(got))
        yield sets


def band_keys(sets: list[np.ndarray]) -> np.ndarray:
    """For each set one bucket key per signature band; keys of different bands differ."""
    first = np.cumsum([0, *map(len, sets)])
    places = signatures(np.concatenate([np.zeros(0, np.uint64), *sets]), first, BANDS * ROWS)
    bits = places.view(np.uint64).reshape(len(sets), BANDS, ROWS)
    keys = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), (len(sets), BANDS)).copy()
    for k in range(ROWS):
        keys = mix(keys * np.uint64(0x2545F4914F6CDD1D) + bits[:, :, k])
    return keys.view(np.int64)


def _profiles(docs: DataFrame, size: int) -> DataFrame:
    def run(batches):
        for batch in batches:
            at = 0
            for sets in shingle_sets(batch.column(1), size):
                keys = band_keys(sets)
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).slice(at, len(sets)),
                    pa.array([len(s) for s in sets], pa.int64()),
                    pa.array([hashlib.blake2b(s.tobytes(), digest_size=16).digest() for s in sets], pa.binary()),
                    pa.FixedSizeListArray.from_arrays(pa.array(keys.ravel()), BANDS).cast(pa.list_(pa.int64())),
                ], ["doc_id", "n_shingles", "set_key", "bands"])
                at += len(sets)
    return docs.select("doc_id", "text").mapInArrow(
        run, "doc_id long, n_shingles long, set_key binary, bands array<long>")


def _full_sets(docs: DataFrame, size: int) -> DataFrame:
    def run(batches):
        for batch in batches:
            at = 0
            for sets in shingle_sets(batch.column(1), size):
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).slice(at, len(sets)),
                    pa.array([s.view(np.int64) for s in sets], pa.list_(pa.int64()))], ["doc_id", "shingles"])
                at += len(sets)
    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, shingles array<long>")


def _links_in_block(percent: int):
    """Links between members (``side`` 0) and others (``side`` 1) of different components."""
    def run(block: pd.DataFrame) -> pd.DataFrame:
        here, there = block[block.side == 0], block[block.side == 1]
        src, dst = [], []
        if len(here) and len(there):
            sizes = here.shingles.map(len).to_numpy()
            held = np.concatenate(here.shingles.to_numpy())
            order = np.argsort(held)
            held, owner = held[order], np.repeat(np.arange(len(here)), sizes)[order]
            ids, comps = here.doc_id.to_numpy(), here.component.to_numpy()
            for doc, comp, own in zip(there.doc_id, there.component, there.shingles):
                lo, hi = np.searchsorted(held, own, "left"), np.searchsorted(held, own, "right")
                at = np.repeat(lo - np.cumsum([0, *(hi - lo)[:-1]]), hi - lo) + np.arange((hi - lo).sum())
                common = np.bincount(owner[at], minlength=len(here))
                linked = (100 * common >= percent * (sizes + len(own) - common)) & (comps != comp)
                found = ids[linked][np.unique(comps[linked], return_index=True)[1]]
                src += [doc] * len(found)
                dst += found.tolist()
        return pd.DataFrame({"src": np.array(src, np.int64), "dst": np.array(dst, np.int64)})
    return run


def near_duplicates(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """Group the rows of ``docs`` (``doc_id`` unique, ``text``) whose sets of ``size``-word
    shingles have a Jaccard similarity of at least ``percent`` / 100, directly or through others.

    Returns ``doc_id, n_shingles, component_id, kept``: the size of the document's set, the
    smallest ``doc_id`` of its group and whether it is that document. Words are runs of
    characters other than ASCII white space, with A-Z lower-cased. A NULL, empty or blank text
    has an empty set and is a group of its own; a text shorter than a shingle is one shingle.
    Rows with a NULL ``doc_id`` are left out. Other columns are ignored."""
    docs = docs.where(F.col("doc_id").isNotNull())
    profiles = keep(_profiles(docs, size), "signatures")
    filled = profiles.where("n_shingles > 0")
    classes = keep(filled.groupBy("set_key").agg(F.min(F.struct("doc_id", "bands")).alias("first"))
                   .select("set_key", F.col("first.doc_id").alias("doc_id"), "first.bands"), "classes")

    members = classes.select("doc_id", F.explode("bands").alias("bucket"))
    shared = members.groupBy("bucket").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    members = keep(members.join(shared, "bucket"), "buckets")
    popular = members.groupBy("doc_id").agg(F.sum("n").alias("popularity"))
    hubs = keep(members.join(popular, "doc_id").groupBy("bucket")
                .agg(F.max_by("doc_id", F.struct("popularity", -F.col("doc_id"))).alias("hub")), "hubs")
    stars = keep(members.join(hubs, "bucket").select("doc_id", "hub").distinct(), "stars")

    wanted = stars.select("doc_id").distinct()
    sets = keep(_full_sets(docs.select("doc_id", "text").join(wanted.hint("merge"), "doc_id", "left_semi"), size), "sets")
    hub_sets = sets.select(F.col("doc_id").alias("hub"), F.col("shingles").alias("hub_shingles"))
    common = F.size(F.array_intersect("shingles", "hub_shingles"))
    links = keep(stars.where("doc_id != hub").join(sets, "doc_id").join(hub_sets, "hub")
                 .withColumn("common", common)
                 .where(100 * F.col("common") >= percent * (F.size("shingles") + F.size("hub_shingles") - F.col("common")))
                 .select(F.col("doc_id").alias("src"), F.col("hub").alias("dst")), "links")
    found = connected_components(links)

    more = keep(_unresolved_links(stars, found, sets, percent), "more-links")
    if not more.isEmpty():
        found = connected_components(links.unionByName(more))

    groups = (classes.select("set_key", "doc_id").join(found.withColumnRenamed("id", "doc_id"), "doc_id", "left")
              .select("set_key", F.coalesce("component", "doc_id").alias("component_id")))
    return (profiles.select("doc_id", "n_shingles", "set_key")
            .join(keep(groups, "groups"), "set_key", "left")
            .select("doc_id", "n_shingles",
                    F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id"))
            .withColumn("kept", F.col("component_id") == F.col("doc_id")))


def _unresolved_links(stars: DataFrame, found: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links between members of one hub that its star left in different components.

    Only members outside the hub's own component can miss a link, so they are compared with all
    others of the hub: both sides are cut into blocks of about ``BLOCK`` documents and each pair
    of blocks is a group of its own."""
    named = stars.join(found.withColumnRenamed("id", "doc_id"), "doc_id", "left")
    named = named.withColumn("component", F.coalesce("component", "doc_id"))
    home = F.max(F.when(F.col("doc_id") == F.col("hub"), F.col("component"))).alias("home")
    apart = F.col("component") != F.col("home")
    # The hub itself has been compared with everyone.
    groups = keep(named.groupBy("hub").agg(home, F.count(F.lit(1)).alias("n"), F.min("component").alias("low"),
                                           F.max("component").alias("high"))
                  .where("low != high and n > 2"), "open-hubs")
    rows = keep(named.join(groups.select("hub", "home", "n"), "hub").where("doc_id != hub")
                .withColumn("apart", apart), "open-members")
    outside = rows.where("apart").groupBy("hub").agg(F.count(F.lit(1)).alias("n_apart"))
    rows = rows.join(keep(outside, "outside"), "hub")
    blocks = lambda n: F.ceil(F.col(n) / BLOCK).cast("int")
    own = lambda n: F.pmod(F.xxhash64("doc_id"), blocks(n)).cast("int")
    here = rows.select("hub", "doc_id", "component", F.lit(0).alias("side"), own("n").alias("a"),
                       F.explode(F.sequence(F.lit(0), blocks("n_apart") - 1)).alias("b"))
    there = rows.where("apart").select("hub", "doc_id", "component", F.lit(1).alias("side"),
                                       F.explode(F.sequence(F.lit(0), blocks("n") - 1)).alias("a"), own("n_apart").alias("b"))
    return (here.unionByName(there).join(sets, "doc_id").groupBy("hub", "a", "b")
            .applyInPandas(_links_in_block(percent), "src long, dst long"))
