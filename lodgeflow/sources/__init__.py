"""Sources and sinks: the CSV raw zone, versioned Parquet tables and the catalog."""

from lodgeflow.sources.catalog import register_table
from lodgeflow.sources.csv import land_raw_csv, scan_raw_csv
from lodgeflow.sources.parquet import data_file_manifest, scan_curated_parquet
from lodgeflow.sources.tables import current_version, write_version

__all__ = [
    "current_version",
    "data_file_manifest",
    "land_raw_csv",
    "register_table",
    "scan_curated_parquet",
    "scan_raw_csv",
    "write_version",
]
