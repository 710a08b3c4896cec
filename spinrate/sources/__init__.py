"""Sources and sinks: Parquet, catalog tables, JDBC databases and dated snapshots."""
