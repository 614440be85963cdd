"""Input sources: Parquet tables, folders of CSV files, databases and data generators."""
