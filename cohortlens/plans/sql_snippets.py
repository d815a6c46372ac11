"""Shared pieces of the plain-SQL statements of the analyses.

Several analyses carry a SQL statement that states their result directly over the raw
tables (named ``case_reports``, ``case_vaccines`` and ``case_symptoms``), written the naive
way: materialise the join, then count. The statements use portable SQL plus DuckDB's
``regexp_full_match`` and ``strptime`` and serve as an independent check of the Spark plans.
"""

from cohortlens.functions.missing import MISSING_MARKERS
from cohortlens.operators.mentions import EXCLUDED_TERMS


def _quote(s: str) -> str:
    return "'" + s.replace("'", "''") + "'"


MARKER_LIST = ", ".join(_quote(m) for m in MISSING_MARKERS)
EXCLUDED_LIST = ", ".join(_quote(t) for t in EXCLUDED_TERMS)


def missing(col: str) -> str:
    return f"({col} IS NULL OR {col} IN ({MARKER_LIST}))"


def kept(col: str) -> str:
    return f"(NOT {missing(col)} AND {col} NOT IN ({EXCLUDED_LIST}))"


def age(col: str = "CAGE_YR") -> str:
    return (f"(CASE WHEN regexp_full_match(trim({col}), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') "
            f"THEN TRY_CAST(trunc(TRY_CAST(trim({col}) AS DECIMAL(38,10))) AS INTEGER) END)")


def band(age_expr: str) -> str:
    return (f"(CASE WHEN {age_expr} BETWEEN 1 AND 14 THEN 'children' "
            f"WHEN {age_expr} BETWEEN 15 AND 24 THEN 'youth' "
            f"WHEN {age_expr} BETWEEN 25 AND 64 THEN 'adults' "
            f"WHEN {age_expr} >= 65 THEN 'seniors' END)")


def cohort(col: str = "VAX_MANU") -> str:
    return (f"(CASE WHEN {col} = 'MODERNA' THEN 'moderna' WHEN {col} = 'JANSSEN' THEN 'janssen' "
            f"WHEN starts_with({col}, 'PFIZER') THEN 'pfizer' END)")


def mdy_date(col: str) -> str:
    return (f"(CASE WHEN regexp_full_match({col}, '[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}}') "
            f"THEN TRY_CAST(try_strptime({col}, '%m/%d/%Y') AS DATE) END)")


# Joined rows with a known age: the many-to-many join every cohort table starts from.
JOINED_CTE = f"""joined AS (
    SELECT r.VAERS_ID, r.STATE, r.CAGE_YR, r.SEX, r.DIED, r.RECOVD, r.L_THREAT,
           v.VAX_TYPE, v.VAX_MANU, s.SYMPTOM1, s.SYMPTOM2, s.SYMPTOM3, s.SYMPTOM4,
           s.SYMPTOM5, {age('r.CAGE_YR')} AS age
    FROM case_vaccines v
    JOIN case_symptoms s ON s.VAERS_ID = v.VAERS_ID
    JOIN case_reports r ON r.VAERS_ID = v.VAERS_ID)"""

COHORT_ROWS_CTE = f"""cohort_rows AS (
    SELECT {cohort()} AS cohort, *, {band('age')} AS age_band FROM joined
    WHERE age IS NOT NULL AND {cohort()} IS NOT NULL)"""

SLOTS_CTE = """slots AS (
    SELECT cohort, age_band, SEX, STATE, VAX_TYPE, 1 AS slot, SYMPTOM1 AS symptom FROM cohort_rows
    UNION ALL SELECT cohort, age_band, SEX, STATE, VAX_TYPE, 2, SYMPTOM2 FROM cohort_rows
    UNION ALL SELECT cohort, age_band, SEX, STATE, VAX_TYPE, 3, SYMPTOM3 FROM cohort_rows
    UNION ALL SELECT cohort, age_band, SEX, STATE, VAX_TYPE, 4, SYMPTOM4 FROM cohort_rows)"""


def with_ctes(*ctes: str) -> str:
    return "WITH " + ",\n".join(ctes) + "\n"
