"""The corpus operators applied to the whole tables of a folder, each ``(spark, folder)``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.llm.bpe import encoding_digests
from cohortlens.llm.divergence import source_divergence
from cohortlens.llm.exact_search import integer_top_k
from cohortlens.llm.fill_middle import fill_in_middle, with_digests
from cohortlens.llm.lm_score import language_scores
from cohortlens.llm.main_text import main_text
from cohortlens.llm.neardup import near_duplicates
from cohortlens.llm.packing import pack_documents
from cohortlens.llm.passages import repeated_passages
from cohortlens.llm.phrase_index import build_index, find_phrases
from cohortlens.llm.storage import read_corpus
from cohortlens.llm.suffix_dedup import remove_repeats
from cohortlens.llm.toxicity import toxicity_scores
from cohortlens.llm.tree_search import nearest_neighbours


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share most of their two-word shingles."""
    return near_duplicates(read_corpus(spark, folder, "documents"), size=2)


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents as token pieces, packed into sequences of 1024 ids."""
    return pack_documents(read_corpus(spark, folder, "documents"))


def document_encodings(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's token ids and of the text decoded from them."""
    return encoding_digests(read_corpus(spark, folder, "documents"))


def best_integer_products(spark: SparkSession, folder: str) -> DataFrame:
    """The ten best matches of every hundredth vector, exactly, in integer arithmetic."""
    return integer_top_k(read_corpus(spark, folder, "embeddings"))


def similar_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """About the twenty nearest neighbours of every twentieth vector."""
    return nearest_neighbours(read_corpus(spark, folder, "embeddings"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity scores of all documents, learned from the labelled ones."""
    return toxicity_scores(read_corpus(spark, folder, "documents"), read_corpus(spark, folder, "labels"))


def document_language_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each document is by word frequencies and by the context-mixing model."""
    return language_scores(read_corpus(spark, folder, "documents"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page."""
    return main_text(read_corpus(spark, folder, "pages"))


def document_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Passages of 50 words and more that an earlier document has nearly the same."""
    return repeated_passages(read_corpus(spark, folder, "documents"))


def document_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """How many bytes of each document lie in 100-byte strings seen before, and a digest of the rest."""
    return (remove_repeats(read_corpus(spark, folder, "documents"))
            .select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256")))


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document lie in ten consecutive words of a benchmark item, and which
    items these are."""
    found = find_phrases(build_index(read_corpus(spark, folder, "documents")), read_corpus(spark, folder, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))


def documents_with_middle_last(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document is cut to move its middle to the end, with digests of the output and of
    the text restored from it."""
    return with_digests(fill_in_middle(read_corpus(spark, folder, "documents")))


def document_source_divergence(spark: SparkSession, folder: str) -> DataFrame:
    """How far the sources of each language differ in their words, and the words that set them apart."""
    return source_divergence(read_corpus(spark, folder, "documents"))
