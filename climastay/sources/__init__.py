"""Reading the input tables and writing results."""

from climastay.sources.tables import read_table, shared_dir, new_shared_path
from climastay.sources.csv import read_csv, read_csv_years, read_csv_skip_subheader
from climastay.sources.sinks import write_single_csv, write_table, overwrite_partitions

__all__ = [
    "read_table",
    "shared_dir",
    "new_shared_path",
    "read_csv",
    "read_csv_years",
    "read_csv_skip_subheader",
    "write_single_csv",
    "write_table",
    "overwrite_partitions",
]
