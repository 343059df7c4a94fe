"""Reading and writing: declared schemas, Parquet exports, delivered CSV files and the warehouse."""
