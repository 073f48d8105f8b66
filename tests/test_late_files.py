"""Files that arrive between two calls show up in the second one."""

from pyspark.sql import functions as F

from tunegraph.plans.exports import upsert_latest_track_records
from tunegraph.plans.extraction import source_counts
from tunegraph.sources import read_annotation_rows, read_mismatch_log, read_track_records


def test_later_files_are_seen_in_any_folder(spark, small_dir, scratch):
    tracks = read_track_records(spark, small_dir)
    late = F.crc32(F.col("path").cast("binary")) % 2 == 0
    read_mismatch_log(spark, small_dir).write.parquet(f"{scratch}/mismatch_log.parquet")
    read_annotation_rows(spark, small_dir).write.parquet(f"{scratch}/annotations.parquet")
    tracks.where(~late).write.parquet(f"{scratch}/track_records.parquet/y=2011/m=1")
    before = source_counts(spark, scratch).collect()
    upsert_latest_track_records(spark, scratch, f"{scratch}/current")
    tracks.where(late).write.mode("append").parquet(f"{scratch}/track_records.parquet/y=2011/m=1")
    assert source_counts(spark, scratch).collect() == source_counts(spark, small_dir).collect() != before
    current = upsert_latest_track_records(spark, scratch, f"{scratch}/current")
    assert current.count() == tracks.select("path").distinct().count()
