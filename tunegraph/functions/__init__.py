"""Column-level functions: all built-in Spark expressions, no Python UDFs."""

from tunegraph.functions.columns import (
    array_total,
    csv_line,
    divide_or_null,
    empty_to_null,
    fold_case,
    is_number_text,
    known_year,
    non_blank,
    normalize_weights,
    pairs_to_structs,
    parse_crawl_time,
    to_double,
    to_int,
)

__all__ = [
    "array_total",
    "csv_line",
    "divide_or_null",
    "empty_to_null",
    "fold_case",
    "is_number_text",
    "known_year",
    "non_blank",
    "normalize_weights",
    "pairs_to_structs",
    "parse_crawl_time",
    "to_double",
    "to_int",
]
