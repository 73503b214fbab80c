"""Sources and sinks: raw Parquet extracts, CSV files, catalog tables, published versions, JDBC."""
