"""Reading and writing: named Parquet tables, raw line tables and CSV files."""
