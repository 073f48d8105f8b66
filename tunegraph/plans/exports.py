"""Export and persistence jobs: saved graphs, CSV exports, manifests, upserts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunegraph.frames import union_all
from tunegraph.operators.merging import table_counts
from tunegraph.plans.common import inputs, staging
from tunegraph.plans.loading import run_bulk_import
from tunegraph.schema import STAGING_ORDER
from tunegraph.session import new_work_path
from tunegraph.sinks import csv as csv_sink
from tunegraph.sinks.manifest import corpus_files, read_manifest, write_manifest
from tunegraph.sinks.batches import content_id, upsert_batches
from tunegraph.sources.csv import read_import_bundle, read_staging_csv
from tunegraph.sources.graph import load_graph

#: Corpus name, folder root and file extension of the two source corpora.
CORPORA = (("tracks", "data", ".h5"), ("annotations", "tags", ".json"))


def save_and_reload_graph(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the bulk graph to a new folder, read it back, count each table."""
    target = new_work_path(spark, "graph")
    run_bulk_import(spark, staging(inputs(spark, data_dir), materialize=True), target, tolerance=None)
    return table_counts(load_graph(spark, target))


def export_import_bundle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the import bundle, read it back by its headers and count each table."""
    target = new_work_path(spark, "bundle")
    csv_sink.write_import_bundle(spark, staging(inputs(spark, data_dir)), target)
    back = read_import_bundle(spark, target)
    parts = [
        back[name].agg(F.count("*").alias("row_count")).select(
            F.lit(csv_sink.short_name(name)).alias("short_name"),
            F.lit(csv_sink.typed_header(name)).alias("header"),
            "row_count",
        )
        for name in STAGING_ORDER
    ]
    return union_all(parts)


def export_headed_csv(spark: SparkSession, data_dir: str, single_file: bool = False) -> DataFrame:
    """Write headed CSV per table, read it back by header and count each table."""
    target = new_work_path(spark, "csv")
    csv_sink.write_headed_csv(staging(inputs(spark, data_dir)), target, single_file)
    back = read_staging_csv(spark, target)
    parts = [
        back[name].agg(F.count("*").alias("row_count")).select(
            F.lit(name).alias("table_name"), F.lit(csv_sink.plain_header(name)).alias("header"), "row_count"
        )
        for name in STAGING_ORDER
    ]
    return union_all(parts)


def write_file_manifests(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, overwrite: bool = False
) -> DataFrame:
    """List both corpora into text manifests and return the listed (corpus, path) rows."""
    raw = inputs(spark, data_dir)
    out_dir = out_dir or new_work_path(spark, "manifests")
    sources = {"tracks": raw.track_records, "annotations": raw.annotations}
    results = []
    for corpus, root, ext in CORPORA:
        target = f"{out_dir}/{corpus}"
        write_manifest(corpus_files(sources[corpus], root, ext), target, overwrite)
        results.append(read_manifest(spark, target).select(F.lit(corpus).alias("corpus"), "path"))
    return union_all(results)


def upsert_latest_track_records(spark: SparkSession, data_dir: str, table_dir: str | None = None) -> DataFrame:
    """Bring the current table in ``table_dir`` up to date with all of track_records.

    The batch is named by its content: a repeated call changes nothing, and
    files that arrived since the last one are applied whatever their age.
    """
    raw = inputs(spark, data_dir).track_records
    current = upsert_batches(spark, [(content_id(raw), raw)], table_dir or new_work_path(spark, "current-tracks"))
    return current.select(
        "path", "track_id", "song_id", "artist_id", "artist_name", "title", "year", "release", "file_mtime"
    )
