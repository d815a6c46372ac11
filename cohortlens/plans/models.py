"""Models over reports: predicting a recorded death, and filling in missing ages.

Both train with Spark ML on per-report feature rows, save the fitted model under the
results folder and publish their evaluation (test AUC, held-out mean absolute error) as a
small metrics table next to their output.
"""

import time

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator, RegressionEvaluator
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (DoubleType, IntegerType, LongType, StringType, StructField,
                               StructType)

from cohortlens.functions.flags import flag_set
from cohortlens.operators.features import (feature_stages, model_inputs, report_ages,
                                           report_tokens, seeded_split)
from cohortlens.plans.storage import output_root
from cohortlens.sources.literal import literal_table
from cohortlens.sources.published import publish, read_published
from cohortlens.sources.tables import read_case_tables


PREDICTION_SCHEMA = StructType([StructField("VAERS_ID", LongType()), StructField("split", StringType()),
                                StructField("died_label", IntegerType()),
                                StructField("p_died", DoubleType())])
METRICS_SCHEMA = StructType([StructField("metric", StringType()), StructField("value", DoubleType())])
IMPUTED_SCHEMA = StructType([StructField("VAERS_ID", LongType()),
                             StructField("age_imputed", IntegerType())])


def _save_model(model, root: str, name: str) -> str:
    path = f"{root.rstrip('/')}/models/{name}/{time.time_ns():020d}"
    model.save(path)
    return path


def _publish_metrics(spark, root, name, metrics: dict):
    rows = [(k, float(v)) for k, v in metrics.items()]
    publish(literal_table(spark, rows, METRICS_SCHEMA), root, name)


def death_outcome_classifier(spark: SparkSession, folder: str, seed: int = 7,
                             test_fraction: float = 0.2) -> DataFrame:
    """``VAERS_ID, split, died_label, p_died`` for every report, from a logistic regression
    on age, sex, state, vaccine types and makers, and symptom terms (never outcome fields or
    free text). Test-set AUC is published as ``death_classifier_metrics``."""
    root = output_root(spark, folder)
    t = read_case_tables(spark, folder)
    labels = t.reports.groupBy("VAERS_ID").agg(
        F.max(flag_set("DIED")).cast("int").alias("died_label"))
    rows = (labels.join(report_ages(t.reports), "VAERS_ID")
            .join(report_tokens(t.reports, t.vaccines, t.symptoms), "VAERS_ID", "left")
            .withColumn("split", seeded_split("VAERS_ID", test_fraction, seed)))
    data = model_inputs(rows).withColumn("label", F.col("died_label").cast("double")).cache()
    pipeline = Pipeline(stages=feature_stages(with_age=True) + [
        LogisticRegression(maxIter=25, regParam=0.01, elasticNetParam=0.0, tol=1e-4)])
    model = pipeline.fit(data.where(F.col("split") == "train"))
    scored = model.transform(data).select(
        "VAERS_ID", "split", "died_label", vector_to_array("probability")[1].alias("p_died"))
    publish(scored, root, "death_predictions", fmt="parquet")
    scored = read_published(spark, root, "death_predictions", PREDICTION_SCHEMA, fmt="parquet")
    test = scored.where(F.col("split") == "test").select(
        F.col("died_label").cast("double").alias("label"), F.col("p_died").alias("score"))
    auc = BinaryClassificationEvaluator(metricName="areaUnderROC",
                                        rawPredictionCol="score").evaluate(test)
    _save_model(model, root, "death_outcome_classifier")
    _publish_metrics(spark, root, "death_classifier_metrics", {"test_auc": auc})
    data.unpersist()
    return scored


def missing_age_imputation(spark: SparkSession, folder: str, seed: int = 11,
                           holdout_fraction: float = 0.2) -> DataFrame:
    """``VAERS_ID, age_imputed`` for every report with no readable age, from a linear model
    trained on reports with a known age (sex, state, vaccine types, makers, dose numbers and
    symptom terms). Held-out mean absolute error is published as
    ``age_imputation_metrics``."""
    root = output_root(spark, folder)
    t = read_case_tables(spark, folder)
    tokens = report_tokens(t.reports, t.vaccines, t.symptoms,
                           vaccine_fields=("VAX_TYPE", "VAX_MANU", "VAX_DOSE_SERIES"))
    rows = (report_ages(t.reports).join(tokens, "VAERS_ID", "left")
            .withColumn("split", seeded_split("VAERS_ID", holdout_fraction, seed)))
    data = model_inputs(rows).withColumn("label", F.col("age").cast("double")).cache()
    known = data.where(F.col("label").isNotNull())
    pipeline = Pipeline(stages=feature_stages(with_age=False) + [
        LinearRegression(maxIter=25, regParam=0.1, elasticNetParam=0.0)])
    model = pipeline.fit(known.where(F.col("split") == "train"))
    mae = RegressionEvaluator(metricName="mae").evaluate(
        model.transform(known.where(F.col("split") == "test")))
    _save_model(model, root, "missing_age_imputation")
    _publish_metrics(spark, root, "age_imputation_metrics", {"holdout_mae": mae})
    unknown = data.where(F.col("label").isNull())
    imputed = F.least(F.greatest(F.round("prediction"), F.lit(0.0)), F.lit(110.0)).cast("int")
    publish(model.transform(unknown).select("VAERS_ID", imputed.alias("age_imputed")), root,
            "imputed_ages", fmt="parquet")
    data.unpersist()
    return read_published(spark, root, "imputed_ages", IMPUTED_SCHEMA, fmt="parquet")
