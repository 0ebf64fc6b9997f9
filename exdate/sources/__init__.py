"""Sources and sinks: Parquet inputs, stored tables, and folders of per-ticker CSV files."""
