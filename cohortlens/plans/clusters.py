"""Probable duplicate reports: reports linked through a shared manufacturer report number,
or through identical patient and vaccination details, grouped transitively."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.functions.dates import parse_mdy_date
from cohortlens.functions.flags import flag_set
from cohortlens.functions.missing import null_if_missing
from cohortlens.operators.components import connected_components, star_edges
from cohortlens.operators.reshape import stack_results
from cohortlens.plans import sql_snippets as q
from cohortlens.sources.tables import FOLLOWUPS, REPORTS, read_table

# Each rule is a set of columns; two reports are linked when their rows agree on all of
# them and none is missing.
LINK_RULES = (
    ("SPLTTYPE",),
    ("STATE", "SEX", "AGE_YRS", "VAX_DATE", "ONSET_DATE"),
)


def duplicate_report_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """``VAERS_ID, cluster_id, cluster_size`` for every report in a cluster of two or more;
    the cluster id is its smallest report id."""
    r = read_table(spark, folder, REPORTS)
    cols = sorted({c for rule in LINK_RULES for c in rule})
    nodes = r.select("VAERS_ID", *[null_if_missing(c).alias(c) for c in cols]).distinct()
    edges = stack_results(*[star_edges(nodes, "VAERS_ID", list(rule)) for rule in LINK_RULES])
    comp = connected_components(edges)
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).alias("cluster_size"))
    return (comp.join(sizes, "component")
            .select(F.col("id").alias("VAERS_ID"), F.col("component").alias("cluster_id"),
                    "cluster_size"))


def consolidate_cases(spark: SparkSession, folder: str) -> DataFrame:
    """``case_id, reports, submissions, died, first_received``: one row per case, which is all reports
    that chain together through shared manufacturer numbers, in the reports or in later submissions.
    Rows are summed per report before they meet their case, so a case of very many rows is no burden."""
    columns = ("VAERS_ID", "SPLTTYPE", "DIED", "RECVDATE")
    rows = stack_results(*(read_table(spark, folder, t).select(*columns) for t in (REPORTS, FOLLOWUPS)))
    numbered = rows.select("VAERS_ID", null_if_missing("SPLTTYPE").alias("number")).distinct()
    cases = connected_components(star_edges(numbered, "VAERS_ID", ["number"]))
    reports = rows.groupBy("VAERS_ID").agg(F.count(F.lit(1)).alias("rows"), F.max(flag_set("DIED")).alias("died"),
                                           F.min(parse_mdy_date("RECVDATE")).alias("received"))
    return (reports.join(cases.withColumnRenamed("id", "VAERS_ID"), "VAERS_ID", "left")
            .groupBy(F.coalesce("component", "VAERS_ID").alias("case_id"))
            .agg(F.count(F.lit(1)).alias("reports"), F.sum("rows").alias("submissions"), F.max("died").alias("died"),
                 F.min("received").alias("first_received")))


# --- plain-SQL statement (all-pairs links and recursive reachability: fine for checks on
# small tables, quadratic on large ones) ---------------------------------------------------

_COLS = sorted({c for rule in LINK_RULES for c in rule})
_NODES = ", ".join(f"CASE WHEN {q.missing(c)} THEN NULL ELSE {c} END AS {c}" for c in _COLS)
_LINKS = "\n    UNION\n    ".join(
    "SELECT a.VAERS_ID AS x, b.VAERS_ID AS y FROM nodes a JOIN nodes b ON "
    + " AND ".join(f"a.{c} = b.{c}" for c in rule) + " AND a.VAERS_ID <> b.VAERS_ID"
    for rule in LINK_RULES)
DUPLICATE_REPORT_CLUSTERS_SQL = f"""
WITH RECURSIVE nodes AS (SELECT DISTINCT VAERS_ID, {_NODES} FROM case_reports),
edges AS ({_LINKS}),
reach(id, other) AS (SELECT x, y FROM edges UNION SELECT r.id, e.y FROM reach r JOIN edges e ON e.x = r.other)
SELECT id AS VAERS_ID, min(other) AS cluster_id, CAST(count(DISTINCT other) AS BIGINT) AS cluster_size
FROM reach GROUP BY id"""

CONSOLIDATE_CASES_SQL = f"""
WITH RECURSIVE r AS (SELECT VAERS_ID, SPLTTYPE, DIED, RECVDATE FROM case_reports
                     UNION ALL SELECT VAERS_ID, SPLTTYPE, DIED, RECVDATE FROM case_followups),
n AS (SELECT DISTINCT VAERS_ID, SPLTTYPE FROM r WHERE NOT {q.missing('SPLTTYPE')}),
hub AS (SELECT SPLTTYPE, min(VAERS_ID) AS y FROM n GROUP BY SPLTTYPE),
e AS (SELECT VAERS_ID AS x, y FROM n JOIN hub USING (SPLTTYPE) UNION SELECT y, VAERS_ID FROM n JOIN hub USING (SPLTTYPE)),
reach(id, low) USING KEY (id) AS (
    SELECT DISTINCT VAERS_ID, VAERS_ID FROM r
    UNION SELECT e.x, min(b.low) FROM e JOIN recurring.reach b ON b.id = e.y JOIN recurring.reach a ON a.id = e.x WHERE b.low < a.low GROUP BY e.x)
SELECT low AS case_id, CAST(count(DISTINCT VAERS_ID) AS BIGINT) AS reports, CAST(count(*) AS BIGINT) AS submissions,
       coalesce(bool_or(DIED = 'Y'), false) AS died, min({q.mdy_date('RECVDATE')}) AS first_received
FROM r JOIN reach ON id = VAERS_ID GROUP BY low"""
