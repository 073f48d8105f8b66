"""Readers for the CSV exports: headed staging folders and import bundles.

Nothing is inferred: staging folders are read by their tables' declared types,
bundles by what their header files say.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tunegraph.schema import EDGES_BY_NAME, NODES_BY_LABEL, NODES_BY_NAME, STAGING_ORDER
from tunegraph.sinks.csv import CSV_READ_OPTIONS, plain_header, short_name
from tunegraph.sinks.fs import read_small_text


def staging_schema(table_name: str) -> T.StructType:
    if table_name in NODES_BY_NAME:
        return NODES_BY_NAME[table_name].staging_schema()
    return EDGES_BY_NAME[table_name].schema()


def read_staging(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """The thirteen folders of headerless parts written by ``write_staging``, typed."""
    return {
        name: spark.read.schema(staging_schema(name)).options(**CSV_READ_OPTIONS).csv(f"{folder}/{name}")
        for name in STAGING_ORDER
    }


def read_staging_csv(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """The thirteen headed CSV folders, typed, under staging column names."""
    out = {}
    for name in STAGING_ORDER:
        schema = staging_schema(name)
        header_schema = T.StructType(
            [T.StructField(h, f.dataType) for h, f in zip(plain_header(name).split(","), schema.fields)]
        )
        df = spark.read.schema(header_schema).options(**CSV_READ_OPTIONS).option("header", "true").csv(
            f"{folder}/{name}"
        )
        out[name] = df.toDF(*schema.fieldNames())
    return out


class BadHeader(ValueError):
    """Raised when a header file doesn't describe its table."""


#: Types that a header can name; columns without one are text.
HEADER_TYPES = {"": T.StringType(), "STRING": T.StringType(), "INT": T.IntegerType(), "LONG": T.LongType(),
                "FLOAT": T.DoubleType(), "DOUBLE": T.DoubleType(), "BOOLEAN": T.BooleanType()}
HEADER_FIELD = re.compile(r"(?P<name>[^:]*)(?::(?P<kind>\w+)(?:\((?P<group>[^)]*)\))?)?")


@dataclass(frozen=True)
class TypedHeader:
    """What a header file says: the columns, which one is the key, and whose keys the ends of edges are."""

    columns: T.StructType
    key: str | None
    groups: dict[str, str]  # ID, START_ID or END_ID -> group of keys


def parse_header(header: str) -> TypedHeader:
    """``name:ID(group)``, ``:START_ID(group)``, ``:END_ID(group)`` and ``name:TYPE`` fields."""
    columns, groups, key = T.StructType(), {}, None
    for text in header.strip().split(","):
        field = HEADER_FIELD.fullmatch(text.strip())
        kind = (field["kind"] or "") if field else None
        name = {"START_ID": "src", "END_ID": "dst"}.get(kind, field and field["name"])
        if kind in ("ID", "START_ID", "END_ID"):
            groups[kind] = field["group"] or ""
            key = name if kind == "ID" else key
        elif kind not in HEADER_TYPES:
            raise BadHeader(f"can't read the field {text!r}")
        columns = columns.add(name, HEADER_TYPES.get(kind, T.StringType()))
    return TypedHeader(columns, key, groups)


def _check_roles(name: str, header: TypedHeader) -> None:
    """The key and the ends must be those of the table that the header stands for."""
    if name in NODES_BY_NAME:
        table = NODES_BY_NAME[name]
        expected, groups = table.graph_columns, {"ID": table.short_name}
        right_key = header.key == table.graph_key
    else:
        edge = EDGES_BY_NAME[name]
        expected, right_key = edge.columns, header.key is None
        groups = {"START_ID": NODES_BY_LABEL[edge.src_label].short_name, "END_ID": NODES_BY_LABEL[edge.dst_label].short_name}
    if sorted(header.columns.fieldNames()) != sorted(expected) or header.groups != groups or not right_key:
        raise BadHeader(f"the header of {short_name(name)} doesn't fit {name}: {header}")


def read_import_bundle(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """Headerless parts read under their separate typed headers, by staging name.

    The header files alone say which columns the parts have, in which order and
    of which types.  A value that isn't of its column's type ends the job.
    """
    out = {}
    for name in STAGING_ORDER:
        short = short_name(name)
        header = parse_header(read_small_text(spark, f"{folder}/hdr-{short}.csv"))
        _check_roles(name, header)
        parts = (
            spark.read.schema(header.columns).options(**CSV_READ_OPTIONS).option("header", "false")
            .option("pathGlobFilter", f"{short}-[0-9][0-9][0-9]*").csv(folder)
        )
        stored = NODES_BY_NAME[name].graph_columns if name in NODES_BY_NAME else EDGES_BY_NAME[name].columns
        out[name] = parts.select(
            *(F.col(c).cast(f.dataType).alias(f.name) for c, f in zip(stored, staging_schema(name).fields, strict=True))
        )
    return out
