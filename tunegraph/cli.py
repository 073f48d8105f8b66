"""Command-line entry of the extraction and import jobs.

    python -m tunegraph.cli extract SOURCE OUT PARALLELISM [--extension .h5]
    python -m tunegraph.cli import STAGING GRAPH [--tolerance N]
    python -m tunegraph.cli import-bundle BUNDLE GRAPH [--tolerance N]

``extract`` reads a folder of raw track files, documents and error logs, and
writes thirteen staging folders, the manifests it worked through and the list
of bad files to OUT, in place of those of an earlier run.

``import`` loads such staging folders into a new graph at GRAPH, which the
graph queries take as ``graph_dir``; ``import-bundle`` does so from a folder of
parts with typed header files.  Both fail when more than N rows are rejected.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from tunegraph.operators.loading import DEFAULT_TOLERANCE
from tunegraph.plans.loading import run_bulk_import
from tunegraph.plans.raw_files import TRACK_EXTENSION, extract_folder
from tunegraph.sources.csv import read_import_bundle, read_staging


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="tunegraph")
    sub = parser.add_subparsers(dest="command", required=True)
    ex = sub.add_parser("extract", help="a folder of raw files to staging tables")
    ex.add_argument("source")
    ex.add_argument("out_dir")
    ex.add_argument("parallelism", type=int)
    ex.add_argument("--extension", default=TRACK_EXTENSION, help="of the track files: .npz or .h5")
    for name, source in (("import", "staging tables"), ("import-bundle", "parts with typed headers")):
        im = sub.add_parser(name, help=f"{source} to a saved graph")
        im.add_argument("source")
        im.add_argument("graph_dir")
        im.add_argument("--tolerance", type=int, default=DEFAULT_TOLERANCE)
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"tunegraph-{args.command}").getOrCreate()
    if args.command == "extract":
        for row in extract_folder(spark, args.source, args.out_dir, args.parallelism, args.extension).collect():
            print(f"{row.table_name}\t{row.row_count}")
        return
    read = read_staging if args.command == "import" else read_import_bundle
    for row in run_bulk_import(spark, read(spark, args.source), args.graph_dir, args.tolerance).collect():
        print(f"{row.table_name}\t{row.loaded}\t{row.rejected}")


if __name__ == "__main__":
    main()
