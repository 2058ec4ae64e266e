"""Readers and writers: Parquet tables, headerless CSV, text lines, manifests, reports."""

from quarry.sources.tables import (
    INTERACTION_SCHEMA,
    POST_SCHEMA,
    read_interactions_csv,
    read_ratings,
    read_table,
    write_interactions_csv,
)
from quarry.sources.text import manifest_corpus, manifest_paths, read_lines, read_manifest, read_stopwords
from quarry.sources.sinks import (
    number_lines,
    write_counts,
    write_json_lines,
    write_json_records,
    write_numbered_report,
    write_text_lines,
)

__all__ = [
    "INTERACTION_SCHEMA",
    "POST_SCHEMA",
    "read_interactions_csv",
    "read_ratings",
    "read_table",
    "write_interactions_csv",
    "manifest_corpus",
    "manifest_paths",
    "read_lines",
    "read_manifest",
    "read_stopwords",
    "number_lines",
    "write_counts",
    "write_json_records",
    "write_numbered_report",
    "write_json_lines",
    "write_text_lines",
]
