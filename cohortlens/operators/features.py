"""Per-report feature rows for the models.

Each report becomes one row: its whole-year age and a bag of tokens such as ``sex=F``,
``state=CA``, ``type=COVID19``, ``manu=MODERNA``, ``dose=2`` and ``term=Headache``. The
tokens are hashed into a fixed number of features, so every token counts, rare ones included, and
no vocabulary is gathered. Per-report
token sets are gathered after de-duplicating ``(report, token)`` pairs across the cluster,
so no list grows beyond one report's own distinct tokens.
"""

from functools import reduce

from pyspark.ml.feature import HashingTF, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.functions.age import parse_age
from cohortlens.functions.missing import null_if_missing
from cohortlens.operators.mentions import SLOTS_5, is_kept_mention

TOKEN_FEATURES = 1 << 13


def _tokens(df: DataFrame, prefix: str, col) -> DataFrame:
    value = null_if_missing(col)
    return (df.select("VAERS_ID", F.concat(F.lit(prefix + "="), value).alias("token"))
            .where(F.col("token").isNotNull()))


def report_tokens(reports, vaccines, symptoms, vaccine_fields=("VAX_TYPE", "VAX_MANU"),
                  report_fields=("SEX", "STATE")) -> DataFrame:
    """``VAERS_ID, tokens``: the distinct feature tokens of each report."""
    names = {"SEX": "sex", "STATE": "state", "VAX_TYPE": "type", "VAX_MANU": "manu",
             "VAX_DOSE_SERIES": "dose"}
    parts = [_tokens(reports, names[c], F.upper(F.trim(F.col(c)))) for c in report_fields]
    parts += [_tokens(vaccines, names[c], F.col(c)) for c in vaccine_fields]
    terms = (symptoms.select("VAERS_ID", F.explode(F.array(*SLOTS_5)).alias("symptom"))
             .where(is_kept_mention("symptom")))
    parts.append(terms.select("VAERS_ID", F.concat(F.lit("term="), "symptom").alias("token")))
    return (reduce(DataFrame.unionByName, parts).distinct()
            .groupBy("VAERS_ID").agg(F.collect_list("token").alias("tokens")))


def report_ages(reports: DataFrame) -> DataFrame:
    """``VAERS_ID, age``: the largest whole-year age among a report's rows (NULL if none)."""
    return reports.groupBy("VAERS_ID").agg(F.max(parse_age("CAGE_YR")).alias("age"))


def model_inputs(rows: DataFrame) -> DataFrame:
    """Add the raw inputs of :func:`feature_stages`: ``toks`` (never NULL), scaled age and
    an age-missing flag."""
    return rows.select(
        "*", F.coalesce("tokens", F.array().cast("array<string>")).alias("toks"),
        F.coalesce(F.col("age") / 100.0, F.lit(0.0)).alias("age_x"),
        F.col("age").isNull().cast("double").alias("age_missing"))


def feature_stages(with_age: bool):
    """Pipeline stages building ``features``: which hashed tokens a report has,
    plus the scaled age and its missing flag when ``with_age``."""
    hashed = HashingTF(inputCol="toks", outputCol="token_vec", binary=True, numFeatures=TOKEN_FEATURES)
    inputs = ["token_vec", "age_x", "age_missing"] if with_age else ["token_vec"]
    return [hashed, VectorAssembler(inputCols=inputs, outputCol="features")]


def seeded_split(id_col: str, test_fraction: float, seed: int):
    """``'test'`` for about ``test_fraction`` of ids by a seeded hash, else ``'train'``."""
    draw = F.pmod(F.xxhash64(F.lit(seed), F.col(id_col)), F.lit(10_000))
    return F.when(draw < F.lit(int(test_fraction * 10_000)), F.lit("test")).otherwise(F.lit("train"))
