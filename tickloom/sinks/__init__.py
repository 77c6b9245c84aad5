"""Writers for CSV datasets, small JSON records and Parquet tables with upsert support."""
