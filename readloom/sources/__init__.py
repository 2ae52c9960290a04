"""Data sources and sinks: Parquet, JDBC, scratch space and the table store."""
