"""Sources and sinks: Parquet, CSV, JDBC, file streams and tables with atomic commits."""
