"""Runnable jobs. Each takes (spark, tables_dir), reads the shop tables and returns a DataFrame."""
