"""Reading and writing: Parquet tables, CSV exports, JDBC sources, file operations, publishing."""
