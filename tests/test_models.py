"""The models score every report, stay in range and publish their evaluation."""

from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from cohortlens.plans import models
from cohortlens.plans.storage import output_root
from cohortlens.sources.published import read_published
from cohortlens.sources.tables import read_table

METRICS = StructType([StructField("metric", StringType()), StructField("value", DoubleType())])


def test_classifier_scores_every_report(spark, sf001):
    out = models.death_outcome_classifier(spark, sf001)
    ids = read_table(spark, sf001, "case_reports").select("VAERS_ID").distinct().count()
    rows = out.collect()
    assert len(rows) == ids == len({r.VAERS_ID for r in rows})
    assert all(0.0 <= r.p_died <= 1.0 for r in rows)
    test_share = sum(r.split == "test" for r in rows) / len(rows)
    assert 0.15 <= test_share <= 0.25
    auc = dict(read_published(spark, output_root(spark, sf001), "death_classifier_metrics",
                              METRICS).collect())["test_auc"]
    assert 0.5 < auc <= 1.0


def test_age_imputation_covers_reports_without_age(spark, sf001):
    from pyspark.sql import functions as F
    from cohortlens.functions.age import parse_age
    out = models.missing_age_imputation(spark, sf001).collect()
    r = read_table(spark, sf001, "case_reports")
    no_age = (r.groupBy("VAERS_ID").agg(F.max(parse_age("CAGE_YR")).alias("a"))
              .where(F.col("a").isNull()).count())
    assert len(out) == no_age
    assert all(0 <= x.age_imputed <= 110 for x in out)
    mae = dict(read_published(spark, output_root(spark, sf001), "age_imputation_metrics",
                              METRICS).collect())["holdout_mae"]
    assert 0 <= mae < 40
