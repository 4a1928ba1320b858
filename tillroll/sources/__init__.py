"""Reading and writing shop tables: Parquet folders, CSV exchange files and published snapshots."""
