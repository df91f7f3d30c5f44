"""Where finished reports go: CSV folders for any Hadoop file system or object
store, and single named CSV files for consumers that want one file per report."""

from seasonbook.sinks.csv_folder import write_csv_folder
from seasonbook.sinks.single_csv import publish_single_csv

__all__ = ["write_csv_folder", "publish_single_csv"]
