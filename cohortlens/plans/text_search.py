"""Finding reports by the words of their free text, the best matches first.

The index holds what each word adds to the score of each report (Okapi BM25), so a search is one
join with its words and a sum. Entries are written in order of word and report: a search reads only
the parts of the files that may hold its words, and a word of very many reports lies in several files.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType

from cohortlens.functions.missing import null_if_missing
from cohortlens.operators.mentions import SLOTS_5
from cohortlens.operators.versions import latest_versions
from cohortlens.plans import sql_snippets as q
from cohortlens.plans.refresh import REFRESH_LATEST_REPORTS_SQL
from cohortlens.plans.storage import output_root
from cohortlens.session import write_once
from cohortlens.sources.published import publish, read_published
from cohortlens.sources.tables import REPORTS, SYMPTOMS, read_table

TEXTS = ("LAB_DATA", "OTHER_MEDS", "CUR_ILL", "HISTORY", "PRIOR_VAX", "ALLERGIES")
WORD = r"[\p{L}\p{Nd}]+"
INDEX = "report_text_index"
INDEX_SCHEMA = StructType([StructField("word", StringType()), StructField("VAERS_ID", LongType()), StructField("gain", DoubleType())])


def words_of(*texts):
    """All words of the given columns: runs of letters and digits, as they are written."""
    return F.regexp_extract_all(F.concat_ws(" ", *(null_if_missing(t) for t in texts)), F.lit(WORD), F.lit(0))


def word_counts(reports: DataFrame) -> DataFrame:
    """``VAERS_ID, length, word, f``: how often each word of the array ``words`` occurs in it, in lower
    case, and NULL once for each report.

    Each array is sorted and counted by itself, so a task holds the words of one report at a time."""
    in_order = F.sort_array(F.concat(F.array(F.lit(None).cast("string")), F.transform("words", F.lower)))
    # Places, counted from 1, where the last of several equal words stands.
    last = F.filter(F.sequence(F.lit(1), F.size("in_order")),
                    lambda i: ~F.get("in_order", i).eqNullSafe(F.get("in_order", i - 1)) | (i == F.size("in_order")))
    counted = F.transform("last", lambda at, k: F.struct(
        F.get("in_order", at - 1).alias("word"), (at - F.coalesce(F.get("last", k - 1), F.lit(0))).cast("long").alias("f")))
    return (reports.select("VAERS_ID", F.size("words").alias("length"), in_order.alias("in_order")).withColumn("last", last)
            .select("VAERS_ID", "length", F.inline(counted)))


def write_index(reports: DataFrame, root: str) -> DataFrame:
    """Index the texts of each report's latest version as a new version of the index."""
    # A report's words are counted where its latest version is found. NULL, once in each report, counts the reports.
    postings = write_once(word_counts(latest_versions(reports).select("VAERS_ID", words_of(*TEXTS).alias("words"))), "postings")
    known = write_once(postings.groupBy("word").agg(F.count(F.lit(1)).alias("n"), F.sum("f").alias("total")), "words")
    n_reports, total = known.agg(F.sum(F.when(F.col("word").isNull(), F.col("n"))), F.sum(F.when(F.col("word").isNotNull(), F.col("total")))).first()
    n_reports, mean = n_reports or 0, (total or 0) / (n_reports or 1)
    rarity = F.log(1 + (n_reports - F.col("n") + 0.5) / (F.col("n") + 0.5))
    gain = F.col("rarity") * 2.2 * F.col("f") / (F.col("f") + 0.3 + 0.9 * F.col("length") / (mean or 1.0))
    entries = postings.join(known.select("word", rarity.alias("rarity")), "word").select("word", "VAERS_ID", gain.alias("gain"))
    publish(entries.repartitionByRange("word", "VAERS_ID").sortWithinPartitions("word", "VAERS_ID"), root, INDEX, fmt="parquet")
    return read_index(reports.sparkSession, root)


def read_index(spark: SparkSession, root: str) -> DataFrame:
    return read_published(spark, root, INDEX, INDEX_SCHEMA, fmt="parquet")


def best_matches(index: DataFrame, searches: DataFrame, top: int = 10) -> DataFrame:
    """``search, rank, VAERS_ID, score``: for each text of the column ``search`` the ``top`` reports that
    match its words best. Scores that agree in six decimals are ordered by id."""
    wanted = searches.select("search", F.explode(words_of("search")).alias("word")).select("search", F.lower("word").alias("word")).distinct()
    scores = index.join(wanted, "word").groupBy("search", "VAERS_ID").agg(F.sum("gain").alias("score")).where("score > 0")
    order = Window.partitionBy("search").orderBy(F.round("score", 6).desc(), "VAERS_ID")
    return scores.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top).select("search", "rank", "VAERS_ID", "score")


def search_report_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Index all reports, then search them for every symptom term."""
    terms = (read_table(spark, folder, SYMPTOMS).select(F.explode(F.array(*SLOTS_5)).alias("search"))
             .where(null_if_missing("search").isNotNull()).distinct())
    return best_matches(write_index(read_table(spark, folder, REPORTS), output_root(spark, folder)), terms)


_WORDS = lambda c: f"list_transform(regexp_extract_all({c}, '{WORD}'), lambda w: lower(w))"
SEARCH_REPORT_TEXTS_SQL = f"""
WITH t AS (SELECT VAERS_ID, list_concat({', '.join(f"CASE WHEN {q.missing(c)} THEN [] ELSE {_WORDS(c)} END" for c in TEXTS)}) AS words
           FROM ({REFRESH_LATEST_REPORTS_SQL})),
p AS (SELECT VAERS_ID, len(words) AS l, unnest(words) AS word FROM t),
f AS (SELECT VAERS_ID, l, word, count(*) AS f FROM p GROUP BY ALL),
n AS (SELECT word, count(*) AS n FROM f GROUP BY ALL),
a AS (SELECT count(*) AS total, avg(len(words)) AS mean FROM t),
s AS (SELECT DISTINCT search FROM ({' UNION ALL '.join(f'SELECT {c} AS search FROM case_symptoms' for c in SLOTS_5)}) WHERE NOT {q.missing('search')}),
w AS (SELECT DISTINCT search, unnest({_WORDS('search')}) AS word FROM s),
x AS (SELECT search, VAERS_ID, sum(ln(1 + (total - n + 0.5) / (n + 0.5)) * 2.2 * f / (f + 0.3 + 0.9 * l / mean)) AS score
      FROM w JOIN f USING (word) JOIN n USING (word) CROSS JOIN a GROUP BY ALL)
SELECT search, CAST(row_number() OVER (PARTITION BY search ORDER BY round(score, 6) DESC, VAERS_ID) AS INTEGER) AS rank, VAERS_ID, score
FROM x WHERE score > 0 QUALIFY rank <= 10"""
