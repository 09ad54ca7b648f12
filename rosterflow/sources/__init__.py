"""Sources and sinks: Parquet extracts, delimited text, JDBC tables, keyed merges."""
