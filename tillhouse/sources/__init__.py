"""Table readers and writers for Parquet directories, CSV files, raw CSV records and published stores."""
