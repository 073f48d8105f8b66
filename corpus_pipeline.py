"""From raw documents to token ids: the steps that prepare a training corpus.

``STAGES`` names the steps in order.  Each takes the session, the rows that its
predecessor kept and the folder of tables, and returns a DataFrame; all but the
last keep the columns of ``documents``.  ``run`` applies them one after another
and writes what each returns to the cluster's shared folder, so that a lost
executor costs a part of one step at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunegraph.llm import bpe, exact_dedup, mixing, near_duplicates, toxicity
from tunegraph.session import cut_lineage


def reject_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that a classifier fitted to ``labels`` finds toxic."""
    return toxicity.drop_toxic(docs, toxicity.fit_on_tables(spark, data_dir))


def keep_one_copy(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Of documents with the same text, keep the one with the largest id."""
    return exact_dedup.drop_equal_texts(docs)


def keep_one_of_alike(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Of each class of near-duplicates, keep the document with the smallest id."""
    return near_duplicates.drop_near_duplicates(docs)


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Put the documents in an order that holds the target mix of sources throughout."""
    return mixing.in_mixed_order(docs)


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of each document, and whether they decode to its text.

    ``file`` and ``row`` say where the document stood in the files of ``docs``,
    which were written in mixed order; sort by them to read the mix.
    """
    ranks = bpe.read_rank_file()
    placed = docs.select(
        "doc_id", "lang", "source", "text",
        F.regexp_extract("_metadata.file_name", r"part-(\d+)", 1).try_cast("int").alias("file"),
        F.col("_metadata.row_index").alias("row"),
        F.xxhash64(F.coalesce("text", F.lit("")).cast("binary")).alias("text_hash"),
    )
    return bpe.decode_ids(bpe.encode_texts(placed, ranks), ranks).select(
        "row.doc_id", "row.lang", "row.source", "row.file", "row.row", "ids",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        (F.xxhash64("decoded") == F.col("row.text_hash")).alias("decodes"),
    )


STAGES = [
    ("toxicity", reject_toxic),
    ("exact deduplication", keep_one_copy),
    ("near-duplicates", keep_one_of_alike),
    ("mixing", mix),
    ("encoding", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over ``documents``."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = cut_lineage(stage(spark, docs, data_dir))
    return docs
