"""Plan shape: no Python evaluation, no Cartesian products, filters and pruning at the scan."""

import pytest
from pyspark.sql import functions as F

from compare import normalized
from tunegraph.operators.loading import bulk_load
from tunegraph.operators.staging import staging_tables
from tunegraph.operators.cleaning import current_documents, kept_tracks
from tunegraph.plans import common

FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_single_table_jobs_read_only_needed_columns(spark, small_dir):
    from tunegraph.plans import extraction

    plan = _plan(extraction.song_tag_edges(spark, small_dir))
    assert "annotations.parquet" in plan and "track_records.parquet" not in plan
    plan = _plan(extraction.performs_edges(spark, small_dir))
    assert "similar_artists" not in plan and "release" not in plan and "title" not in plan


def test_latest_version_limits_rows_before_the_shuffle(spark, small_dir):
    raw = common.inputs(spark, small_dir)
    plan = _plan(kept_tracks(raw.track_records, raw.mismatch_log))
    assert "WindowGroupLimit" in plan
    assert "BroadcastHashJoin" in plan and "LeftAnti" in plan


def test_results_do_not_depend_on_row_order_or_partitions(spark, odd_dir):
    raw = common.inputs(spark, odd_dir)

    def counts(tracks, docs, log):
        st = staging_tables(kept_tracks(tracks, log), current_documents(docs))
        return normalized(bulk_load(st).counts().collect())

    base = counts(raw.track_records, raw.annotations, raw.mismatch_log)
    for parts, seed in ((3, 1), (11, 2)):
        shuffled = counts(raw.track_records.orderBy(F.rand(seed)).repartition(parts),
                          raw.annotations.orderBy(F.rand(seed)).repartition(parts),
                          raw.mismatch_log.unionByName(raw.mismatch_log).repartition(parts))
        assert shuffled == base
