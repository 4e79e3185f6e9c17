"""Readers: file listings and trees, saved stage files, the incoming feed."""

from nbflow.sources.corpus import corpus_documents, corpus_lines, listing_from_directory, listed_paths
from nbflow.sources.incoming import current_versions, incoming_schema, read_incoming, read_incoming_stream
from nbflow.sources.stage_lines import (
    load_predictions,
    prediction_line_status,
    read_stage_lines,
    saved_model_line_status,
    saved_model_tables,
)
from nbflow.sources.tables import read_table

__all__ = [
    "corpus_documents",
    "corpus_lines",
    "current_versions",
    "incoming_schema",
    "listed_paths",
    "listing_from_directory",
    "load_predictions",
    "prediction_line_status",
    "read_incoming",
    "read_incoming_stream",
    "read_stage_lines",
    "read_table",
    "saved_model_line_status",
    "saved_model_tables",
]
