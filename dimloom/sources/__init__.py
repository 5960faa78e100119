"""Readers for the raw feeds. Each returns a DataFrame; nothing is collected."""

from dimloom.sources.files import (
    read_table,
    scan_csv_delimited,
    scan_csv_dir,
    scan_csv_inferred,
    scan_json_documents,
    scan_json_inferred,
    scan_log_json,
    scan_recursive,
    scan_song_json,
)
from dimloom.sources.schemas import LOG_SCHEMA, SONG_SCHEMA, conform
from dimloom.sources.staging import stage_json_auto, stage_json_paths

__all__ = [
    "LOG_SCHEMA",
    "SONG_SCHEMA",
    "conform",
    "read_table",
    "scan_csv_delimited",
    "scan_csv_dir",
    "scan_csv_inferred",
    "scan_json_documents",
    "scan_json_inferred",
    "scan_log_json",
    "scan_recursive",
    "scan_song_json",
    "stage_json_auto",
    "stage_json_paths",
]
