"""Sources and sinks: Parquet feeds, CSV drops, tab-separated export and JDBC."""
