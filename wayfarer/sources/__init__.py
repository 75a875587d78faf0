"""Sources and sinks: source tables, staged repository files, versioned tables."""

from wayfarer.sources.files import read_json_object, read_positional_json, read_raw_files
from wayfarer.sources.staged import (
    airport_directory,
    home_airport,
    home_config,
    land_files,
    staged_file,
)
from wayfarer.sources.table_store import VersionedTable
from wayfarer.sources.tables import SchemaMismatch, SourceTables, check_schema, preview, scan

__all__ = [
    "SchemaMismatch",
    "SourceTables",
    "VersionedTable",
    "airport_directory",
    "check_schema",
    "home_airport",
    "home_config",
    "land_files",
    "preview",
    "read_json_object",
    "read_positional_json",
    "read_raw_files",
    "scan",
    "staged_file",
]
