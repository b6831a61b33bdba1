"""Sources and sinks: delimited files, ZIP archives, Parquet tables and JDBC."""
