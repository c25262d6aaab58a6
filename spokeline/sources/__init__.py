"""Reading and writing tables: Parquet table folders, landed CSV lines, catalog tables, JDBC."""
