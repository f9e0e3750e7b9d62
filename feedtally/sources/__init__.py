"""Sources and sinks: parquet feed tables, raw feed lines, CSV files and reports."""
