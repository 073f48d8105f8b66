"""Sources: raw inputs, manifests, staging CSV, import bundles and saved graphs."""

from tunegraph.sources.tables import (
    RawInputs,
    read_annotation_rows,
    read_inputs,
    read_mismatch_log,
    read_track_records,
)

__all__ = [
    "RawInputs",
    "read_annotation_rows",
    "read_inputs",
    "read_mismatch_log",
    "read_track_records",
]
