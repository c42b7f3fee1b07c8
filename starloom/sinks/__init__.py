"""Writers: Parquet datasets (whole or partitioned) and catalog tables, all safe to re-run."""
