"""Sources: Parquet tables, invoice CSV files and notification streams."""
