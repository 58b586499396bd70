"""Data sources for notes and rules: Parquet tables, delivered CSV and SAS files, databases and DataFrames."""
