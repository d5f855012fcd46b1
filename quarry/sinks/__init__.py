"""Writers: files (CSV, Parquet) and catalog tables (full refresh, partition reload, replace)."""
