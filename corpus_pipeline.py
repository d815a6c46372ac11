"""From raw documents to packed training sequences.

Toxic documents go, one document of each group of near copies stays, passages that an earlier
document has are cut, and what is left is tokenized and packed. Every stage reads what the one
before it wrote: ``(spark, docs, folder) -> DataFrame``, where all but the last return the columns
of ``documents``.
"""

from pyspark.sql import DataFrame, SparkSession

from cohortlens.llm.neardup import near_duplicates
from cohortlens.llm.packing import pack_documents
from cohortlens.llm.passages import without_repeats
from cohortlens.llm.storage import keep, read_corpus
from cohortlens.llm.toxicity import without_toxic


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """``docs`` without those that a model fitted on the ``labels`` table of ``folder`` rejects."""
    return without_toxic(docs, read_corpus(spark, folder, "labels"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """``docs`` with one document of each group of near copies, the one with the smallest ``doc_id``."""
    dropped = near_duplicates(docs).where("not kept").select("doc_id")
    return docs.join(dropped, "doc_id", "left_anti").select(docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """``docs`` without the passages of 50 words and more that an earlier document has nearly the same."""
    return without_repeats(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The pieces of ``docs``, in tokens, with their places in sequences of fixed length."""
    return pack_documents(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", cut_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the ``documents`` of ``folder``."""
    docs = read_corpus(spark, folder, "documents")
    for name, stage in STAGES[:-1]:
        docs = keep(stage(spark, docs, folder), name)
    return STAGES[-1][1](spark, docs, folder)
