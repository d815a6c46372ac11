"""Data-quality audits of the raw tables: missing values, name variants, repeated and
conflicting report versions, orphan ids, inconsistent ages and impossible dates."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.functions.age import parse_age, parse_decimal
from cohortlens.functions.dates import parse_mdy_date
from cohortlens.functions.missing import MISSING_MARKERS, is_marker
from cohortlens.operators.reshape import stack_results
from cohortlens.plans import sql_snippets as q
from cohortlens.sources.schemas import (REPORT_COLUMNS, REPORTS_SCHEMA, SYMPTOMS_SCHEMA,
                                        VACCINES_SCHEMA)
from cohortlens.sources.tables import RAW_TABLES, REPORTS, VACCINES, read_table


def column_profile(df: DataFrame, table_name: str) -> DataFrame:
    """``table_name, column_name, rows, null_count, marker_count, blank_count`` for every
    column, from a single aggregation pass over the table."""
    aggs = [F.count(F.lit(1)).alias("rows")]
    for name, dtype in df.dtypes:
        c = F.col(name)
        aggs.append(F.count_if(c.isNull()).alias(f"n__{name}"))
        if dtype == "string":
            aggs.append(F.count_if(is_marker(c)).alias(f"m__{name}"))
            blank = c.isNotNull() & ~c.isin(*MISSING_MARKERS) & (F.trim(c) == "")
            aggs.append(F.count_if(blank).alias(f"b__{name}"))
    stats = df.agg(*aggs)
    entries = []
    for name, dtype in df.dtypes:
        text = dtype == "string"
        entries.append(F.struct(
            F.lit(name).alias("column_name"),
            F.col(f"n__{name}").alias("null_count"),
            (F.col(f"m__{name}") if text else F.lit(0).cast("long")).alias("marker_count"),
            (F.col(f"b__{name}") if text else F.lit(0).cast("long")).alias("blank_count")))
    return stats.select(F.lit(table_name).alias("table_name"), "rows",
                        F.inline(F.array(*entries))).select(
        "table_name", "column_name", "rows", "null_count", "marker_count", "blank_count")


def missing_value_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Nulls, textual missing markers and blank text per column of the three raw tables."""
    return stack_results(*[column_profile(read_table(spark, folder, t), t) for t in RAW_TABLES])


def manufacturer_name_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Stored manufacturer names that differ only in case or surrounding spaces."""
    v = read_table(spark, folder, VACCINES).where(F.col("VAX_MANU").isNotNull())
    names = (v.groupBy("VAX_MANU").agg(F.count(F.lit(1)).alias("rows"))
             .withColumn("canonical", F.upper(F.trim("VAX_MANU"))))
    shared = (names.groupBy("canonical").agg(F.count(F.lit(1)).alias("variants"))
              .where(F.col("variants") >= 2))
    return names.join(shared, "canonical", "left_semi").select("canonical", "VAX_MANU", "rows")


def _repeated_ids_only(reports: DataFrame) -> DataFrame:
    """Rows of ids that occur more than once. Counting rows per id is a narrow shuffle of
    one column; only the few repeated ids then carry their whole rows into wide
    de-duplication."""
    repeated = (reports.groupBy("VAERS_ID").agg(F.count(F.lit(1)).alias("n"))
                .where(F.col("n") >= 2).select("VAERS_ID"))
    return reports.join(repeated, "VAERS_ID", "left_semi")


def duplicate_report_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Report ids with several rows: how many, how many distinct versions, and whether the
    death flag changes between them."""
    r = _repeated_ids_only(read_table(spark, folder, REPORTS))
    whole_row = F.struct(*REPORT_COLUMNS)
    return (r.groupBy("VAERS_ID")
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.count_distinct(whole_row).alias("versions"),
                 F.count_distinct(F.struct("DIED")).alias("died_values"))
            .where(F.col("rows") >= 2)
            .select("VAERS_ID", "rows", "versions", (F.col("versions") > 1).alias("conflicting"),
                    (F.col("died_values") > 1).alias("died_changes")))


def orphan_rows_audit(spark: SparkSession, folder: str) -> DataFrame:
    """For each ordered pair of tables, ids of the first missing from the second and the
    rows carrying them. One full outer join of per-id row counts answers all six pairs."""
    per_id = [read_table(spark, folder, t).groupBy("VAERS_ID").agg(
        F.count(F.lit(1)).alias(f"n_{i}")) for i, t in enumerate(RAW_TABLES)]
    ids = per_id[0].join(per_id[1], "VAERS_ID", "full").join(per_id[2], "VAERS_ID", "full")
    aggs, entries = [], []
    for i, src in enumerate(RAW_TABLES):
        for j, dst in enumerate(RAW_TABLES):
            if i == j:
                continue
            orphan = F.col(f"n_{i}").isNotNull() & F.col(f"n_{j}").isNull()
            aggs += [F.count_if(orphan).alias(f"ids_{i}_{j}"),
                     F.coalesce(F.sum(F.when(orphan, F.col(f"n_{i}"))), F.lit(0)).alias(f"rows_{i}_{j}")]
            entries.append(F.struct(F.lit(src).alias("source_table"), F.lit(dst).alias("target_table"),
                                    F.col(f"ids_{i}_{j}").alias("ids"),
                                    F.col(f"rows_{i}_{j}").cast("long").alias("rows")))
    return ids.agg(*aggs).select(F.inline(F.array(*entries)))


def _outside(x):
    return x.isNotNull() & ((x < 0) | (x > 120))


def age_consistency_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Rows whose entered and computed ages disagree by more than a year, or are outside
    0-120."""
    r = read_table(spark, folder, REPORTS)
    a, c = parse_decimal("AGE_YRS"), parse_decimal("CAGE_YR")
    out_of_range = _outside(a) | _outside(c)
    exact = [x.cast("decimal(38,18)") for x in (a, c)]        # 2.2 and 1.2 differ by 1, not more
    mismatch = a.isNotNull() & c.isNotNull() & (F.abs(exact[0] - exact[1]) > 1)
    return (r.where(out_of_range | mismatch)
            .select("VAERS_ID", "AGE_YRS", "CAGE_YR",
                    F.when(out_of_range, F.lit("out_of_range")).otherwise(F.lit("mismatch"))
                    .alias("issue")))


DATE_CHECKS = ("onset_before_vax", "death_before_vax", "received_before_onset", "numdays_mismatch")


def date_order_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Rows failing each date-order check; invalid or missing dates are ignored."""
    r = read_table(spark, folder, REPORTS)
    vax, onset = parse_mdy_date("VAX_DATE"), parse_mdy_date("ONSET_DATE")
    died, recv = parse_mdy_date("DATEDIED"), parse_mdy_date("RECVDATE")
    numdays = parse_age("NUMDAYS")
    checks = {
        "onset_before_vax": onset < vax,
        "death_before_vax": died < vax,
        "received_before_onset": recv < onset,
        "numdays_mismatch": numdays != F.datediff(onset, vax),
    }
    stats = r.agg(*[F.count_if(F.coalesce(cond, F.lit(False))).alias(name)
                    for name, cond in checks.items()])
    return stats.unpivot([], list(DATE_CHECKS), "check_name", "rows")


def report_version_changes(spark: SparkSession, folder: str) -> DataFrame:
    """For reports with several differing versions, the columns that change and the values
    they take. Values are de-duplicated per (report, column, value) across the cluster
    before each report's short list is gathered."""
    r = _repeated_ids_only(read_table(spark, folder, REPORTS)).distinct()
    multi = (r.groupBy("VAERS_ID").agg(F.count(F.lit(1)).alias("versions"))
             .where(F.col("versions") >= 2))
    cols = [c for c in REPORT_COLUMNS if c != "VAERS_ID"]
    long = (r.join(multi, "VAERS_ID", "left_semi")
            .select("VAERS_ID", F.inline(F.array(*[
                F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value"))
                for c in cols])))
            .distinct())
    return (long.groupBy("VAERS_ID", "column_name")
            .agg(F.count(F.lit(1)).alias("n_values"),
                 F.array_sort(F.collect_list("value")).cast("array<string>").alias("values"))
            .where(F.col("n_values") > 1)
            .select("VAERS_ID", "column_name", "values"))


def multi_manufacturer_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Reports naming COVID-19 vaccines of more than one manufacturer."""
    v = (read_table(spark, folder, VACCINES)
         .where((F.col("VAX_TYPE") == "COVID19") & F.col("VAX_MANU").isNotNull()))
    return (v.groupBy("VAERS_ID")
            .agg(F.array_sort(F.collect_set("VAX_MANU")).cast("array<string>").alias("manufacturers"),
                 F.count(F.lit(1)).alias("vaccine_rows"))
            .where(F.size("manufacturers") >= 2))


# --- plain-SQL statements ----------------------------------------------------------------

def _profile_sql(table, columns):
    parts = []
    for name, typ in columns:
        text = typ == "string"
        marker = f"count(*) FILTER (WHERE {name} IN ({q.MARKER_LIST}))" if text else "0"
        blank = (f"count(*) FILTER (WHERE {name} IS NOT NULL AND {name} NOT IN ({q.MARKER_LIST}) "
                 f"AND trim({name}) = '')") if text else "0"
        parts.append(f"SELECT '{table}' AS table_name, '{name}' AS column_name, "
                     f"CAST(count(*) AS BIGINT) AS rows, "
                     f"CAST(count(*) FILTER (WHERE {name} IS NULL) AS BIGINT) AS null_count, "
                     f"CAST({marker} AS BIGINT) AS marker_count, CAST({blank} AS BIGINT) AS blank_count "
                     f"FROM {table}")
    return "\nUNION ALL\n".join(parts)


def _columns(schema):
    return [(f.name, "string" if f.dataType.simpleString() == "string" else "other")
            for f in schema.fields]


MISSING_VALUE_PROFILE_SQL = "\nUNION ALL\n".join([
    _profile_sql("case_reports", _columns(REPORTS_SCHEMA)),
    _profile_sql("case_vaccines", _columns(VACCINES_SCHEMA)),
    _profile_sql("case_symptoms", _columns(SYMPTOMS_SCHEMA))])

MANUFACTURER_NAME_VARIANTS_SQL = """
WITH names AS (SELECT VAX_MANU, upper(trim(VAX_MANU)) AS canonical, count(*) AS rows
               FROM case_vaccines WHERE VAX_MANU IS NOT NULL GROUP BY VAX_MANU)
SELECT canonical, VAX_MANU, CAST(rows AS BIGINT) AS rows FROM names
WHERE canonical IN (SELECT canonical FROM names GROUP BY canonical HAVING count(*) >= 2)"""

DUPLICATE_REPORT_AUDIT_SQL = f"""
WITH g AS (SELECT VAERS_ID, count(*) AS rows,
                  (SELECT count(*) FROM (SELECT DISTINCT * FROM case_reports r2
                                         WHERE r2.VAERS_ID = r.VAERS_ID)) AS versions,
                  count(DISTINCT coalesce(DIED, chr(0))) AS died_values
           FROM case_reports r GROUP BY VAERS_ID HAVING count(*) >= 2)
SELECT VAERS_ID, CAST(rows AS BIGINT) AS rows, CAST(versions AS BIGINT) AS versions,
       versions > 1 AS conflicting, died_values > 1 AS died_changes FROM g"""

_ORPHAN_PAIRS = [(a, b) for a in ("case_reports", "case_vaccines", "case_symptoms")
                 for b in ("case_reports", "case_vaccines", "case_symptoms") if a != b]
ORPHAN_ROWS_AUDIT_SQL = "\nUNION ALL\n".join(
    f"SELECT '{a}' AS source_table, '{b}' AS target_table, "
    f"CAST(count(DISTINCT VAERS_ID) AS BIGINT) AS ids, CAST(count(*) AS BIGINT) AS rows "
    f"FROM {a} WHERE VAERS_ID NOT IN (SELECT VAERS_ID FROM {b})" for a, b in _ORPHAN_PAIRS)

def _DEC(c):
    return (f"(CASE WHEN regexp_full_match(trim({c}), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') "
            f"THEN TRY_CAST(trim({c}) AS DOUBLE) END)")

AGE_CONSISTENCY_AUDIT_SQL = f"""
WITH p AS (SELECT VAERS_ID, AGE_YRS, CAGE_YR, {_DEC('AGE_YRS')} AS a, {_DEC('CAGE_YR')} AS c
           FROM case_reports)
SELECT VAERS_ID, AGE_YRS, CAGE_YR,
       CASE WHEN (a < 0 OR a > 120 OR c < 0 OR c > 120) THEN 'out_of_range' ELSE 'mismatch' END AS issue
FROM p WHERE coalesce(a < 0 OR a > 120 OR c < 0 OR c > 120, false) OR coalesce(abs(CAST(a AS DECIMAL(28,9)) - CAST(c AS DECIMAL(28,9))) > 1, false)"""

DATE_ORDER_AUDIT_SQL = f"""
WITH d AS (SELECT {q.mdy_date('VAX_DATE')} AS vax, {q.mdy_date('ONSET_DATE')} AS onset,
                  {q.mdy_date('DATEDIED')} AS died, {q.mdy_date('RECVDATE')} AS recv,
                  {q.age('NUMDAYS')} AS numdays FROM case_reports)
SELECT 'onset_before_vax' AS check_name, CAST(count(*) FILTER (WHERE onset < vax) AS BIGINT) AS rows FROM d
UNION ALL SELECT 'death_before_vax', CAST(count(*) FILTER (WHERE died < vax) AS BIGINT) FROM d
UNION ALL SELECT 'received_before_onset', CAST(count(*) FILTER (WHERE recv < onset) AS BIGINT) FROM d
UNION ALL SELECT 'numdays_mismatch', CAST(count(*) FILTER (WHERE numdays <> (onset - vax)) AS BIGINT) FROM d"""

MULTI_MANUFACTURER_REPORTS_SQL = """
SELECT VAERS_ID, list_sort(list_distinct(list(VAX_MANU))) AS manufacturers,
       CAST(count(*) AS BIGINT) AS vaccine_rows
FROM case_vaccines WHERE VAX_TYPE = 'COVID19' AND VAX_MANU IS NOT NULL
GROUP BY VAERS_ID HAVING count(DISTINCT VAX_MANU) >= 2"""

_TEXT_REPORT_COLUMNS = ", ".join(
    f"CAST({c} AS VARCHAR) AS {c}" if c == "FORM_VERS" else c for c in REPORT_COLUMNS)
_LONG_UNION = "\n    UNION ALL ".join(
    f"SELECT VAERS_ID, '{c}' AS column_name, {c} AS value FROM t"
    for c in REPORT_COLUMNS if c != "VAERS_ID")
REPORT_VERSION_CHANGES_SQL = f"""
WITH d AS (SELECT DISTINCT * FROM case_reports),
multi AS (SELECT VAERS_ID FROM d GROUP BY VAERS_ID HAVING count(*) >= 2),
t AS (SELECT {_TEXT_REPORT_COLUMNS} FROM d WHERE VAERS_ID IN (SELECT VAERS_ID FROM multi)),
long AS ({_LONG_UNION})
SELECT VAERS_ID, column_name, list_sort(list_distinct(list(value))) AS "values"
FROM long GROUP BY VAERS_ID, column_name
HAVING count(DISTINCT coalesce(value, chr(0))) > 1"""
