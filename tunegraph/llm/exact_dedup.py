"""Exact deduplication as a stream with durable state.

Documents arrive as a table of (digest, identifier, place of the text).  A
streaming aggregation keeps one small entry per digest in disk-backed state
that never expires, so later deliveries meet everything seen before.  Where a
digest is hit more than once, the full texts are compared.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunegraph.llm.tables import read_table, with_unique_ids
from tunegraph.session import cut_lineage, new_work_path

DISK_STATE = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    "spark.sql.streaming.stateStore.rocksdb.maxMemoryUsageMB": "200",
    # Else each partition sets 4 MB of disk aside, however little state it has.
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
    # Maintenance may lag behind: a batch ends when its changes are in the shared folder.
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def _update_state(spark: SparkSession, state_dir: str) -> None:
    """Fold arrivals that the state hasn't seen into it; log every changed entry."""
    before = {k: spark.conf.get(k, None) for k in DISK_STATE}
    for k, v in DISK_STATE.items():
        spark.conf.set(k, v)
    try:
        arrivals = spark.readStream.schema("digest binary, doc_id long, row_id long").parquet(f"{state_dir}/arrivals")
        entries = arrivals.groupBy("digest").agg(
            F.max(F.struct("doc_id", "row_id")).alias("keeper"), F.count("*").alias("group_size")
        )

        def log_changes(changed: DataFrame, batch: int) -> None:
            changed.write.mode("overwrite").parquet(f"{state_dir}/entries/batch={batch}")

        query = (
            entries.writeStream.outputMode("update").foreachBatch(log_changes)
            .option("checkpointLocation", f"{state_dir}/checkpoint").trigger(availableNow=True).start()
        )
        query.awaitTermination()
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)


def latest_entries(spark: SparkSession, state_dir: str) -> DataFrame:
    """The state's newest entry per digest: ``keeper`` (doc_id, row_id) and ``group_size``."""
    logged = spark.read.schema(
        "digest binary, keeper struct<doc_id: long, row_id: long>, group_size long, batch long"
    ).parquet(f"{state_dir}/entries")
    return (
        logged.groupBy("digest").agg(F.max_by(F.struct("keeper", "group_size"), "batch").alias("entry"))
        .select("digest", "entry.*")
    )


def _check_bytes(rows: DataFrame, copies: DataFrame) -> None:
    """Compare the full text of every copy with the one that stays."""
    texts = cut_lineage(
        rows.select("row_id", F.coalesce("row.text", F.lit("")).alias("text"))
        .join(copies.select("row_id", "kept_row"), "row_id")
    )
    kept = texts.where("row_id = kept_row").select("kept_row", F.col("text").alias("kept_text"))
    unlike = texts.join(kept, "kept_row").where("text != kept_text").select("row_id", "kept_row").first()
    if unlike:
        raise ValueError(f"different texts share a SHA-256: rows {unlike.row_id} and {unlike.kept_row}")


def find_copies(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``digest`` and ``doc_id`` of all rows, and the rows whose text occurs more than once.

    ``rows`` has ``row_id`` and the packed ``row``.  The second table says for
    each copy which row stays (``kept_row``, ``keep_id``) and how large its
    group is.  Texts are equal when their bytes are; null counts as empty.  The
    row with the largest ``doc_id`` stays, null ids come last, and of rows that
    share the largest id exactly one stays.  An empty table gives no rows.
    Should two different texts ever share a digest, the job fails and names
    them instead of dropping either.
    """
    spark = rows.sparkSession
    state_dir = new_work_path(spark, "dedup-state")
    rows.select(
        F.unhex(F.sha2(F.coalesce("row.text", F.lit("")), 256)).alias("digest"),
        F.col("row.doc_id").cast("long").alias("doc_id"), "row_id",
    ).write.parquet(f"{state_dir}/arrivals")
    _update_state(spark, state_dir)
    arrivals = spark.read.schema("digest binary, doc_id long, row_id long").parquet(f"{state_dir}/arrivals")
    groups = cut_lineage(latest_entries(spark, state_dir).where("group_size > 1"))
    copies = cut_lineage(
        arrivals.join(groups, "digest").select(
            "row_id", F.col("keeper.row_id").alias("kept_row"), F.col("keeper.doc_id").alias("keep_id"), "group_size"
        )
    )
    _check_bytes(rows, copies)
    return arrivals, copies


def drop_equal_texts(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that stay, with their own columns."""
    rows = with_unique_ids(docs)
    _, copies = find_copies(rows)
    return rows.join(copies.where("row_id != kept_row"), "row_id", "left_anti").select("row.*")


def deduplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document, which copy of its text stays."""
    arrivals, copies = find_copies(with_unique_ids(read_table(spark, data_dir, "documents").select("doc_id", "text")))
    alone = F.col("kept_row").isNull()
    return arrivals.join(copies, "row_id", "left").select(
        "doc_id",
        F.when(alone, F.col("doc_id")).otherwise(F.col("keep_id")).alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        (alone | (F.col("row_id") == F.col("kept_row"))).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )
