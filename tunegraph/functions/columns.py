"""Scalar column expressions used across the jobs.

Everything here is a built-in Catalyst expression, so it stays inside
whole-stage code generation; array arithmetic runs as JVM lambdas
(``aggregate``/``transform``) without leaving the executor.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: A decimal or exponent numeral with nothing around it: '85', '85.0', '-1', '2.5e-05'.
NUMBER_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"

#: Crawl-time layout accepted by the annotation reader: date, time, optional 1-6 digit fraction.
CRAWL_TIME_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def empty_to_null(c: Column | str) -> Column:
    """Treat the empty string as absent (graph loaders ignore empty fields)."""
    return F.nullif(_col(c), F.lit(""))


def non_blank(c: Column | str) -> Column:
    """True for text that is neither null nor the empty string; no trimming."""
    c = _col(c)
    return c.isNotNull() & (c != F.lit(""))


def known_year(c: Column | str, positive: bool) -> Column:
    """Year test: ``> 0`` for YEAR nodes, ``<> 0`` for RELEASED_ON edges."""
    c = _col(c)
    return c > 0 if positive else c != 0


def fold_case(c: Column | str) -> Column:
    """Unicode default lower-casing of names and keys."""
    return F.lower(_col(c))


def to_double(c: Column | str) -> Column:
    """Text to double, NULL for text that is not a number."""
    return _col(c).try_cast(T.DoubleType())


def to_int(c: Column | str) -> Column:
    """Text to int, NULL for text that is not an integer."""
    return _col(c).try_cast("int")


def is_number_text(c: Column | str) -> Column:
    """True when the text is a plain decimal or exponent numeral."""
    c = _col(c)
    return c.isNotNull() & c.rlike(NUMBER_TEXT)


def array_total(c: Column | str) -> Column:
    """Sum of a numeric array, left to right; 0.0 for an empty array."""
    return F.aggregate(_col(c), F.lit(0.0).cast("double"), lambda acc, x: acc + x)


def divide_or_null(num: Column, den: Column) -> Column:
    """``num / den``, NULL when ``den`` is 0 (never NaN and never an error)."""
    return F.when(den != 0, num / den)


def normalize_weights(c: Column | str) -> Column:
    """Divide each element by the sum of its own array; NULLs when the sum is 0."""
    c = _col(c)
    total = array_total(c)
    return F.transform(c, lambda x: divide_or_null(x, total))


def pairs_to_structs(c: Column | str, name: str, value: str) -> Column:
    """``[[text, number-text], ...]`` to ``array<struct<name, value double>>``.

    Null lists become empty arrays; order is kept.
    """
    c = _col(c)
    return F.transform(
        F.coalesce(c, F.array()),
        lambda p: F.struct(
            F.get(p, 0).alias(name),
            F.get(p, 1).try_cast("double").alias(value),
        ),
    )


def parse_crawl_time(c: Column | str) -> Column:
    """Crawl-time text ``YYYY-MM-DD HH:MM:SS[.ffffff]`` read as UTC, else NULL.

    The zone is appended to the text, so the result does not depend on the
    session time zone.
    """
    c = _col(c)
    parsed = F.try_to_timestamp(
        F.concat(c, F.lit(" +0000")), F.lit("yyyy-MM-dd HH:mm:ss[.SSSSSS] Z")
    )
    return F.when(c.rlike(CRAWL_TIME_TEXT), parsed)


def csv_line(*cols: Column | str) -> Column:
    """Fields as one CSV line, quoted where needed (commas, quotes and newlines survive)."""
    return F.to_csv(F.struct(*[_col(c) for c in cols]), {"quote": '"', "escape": '"'})
