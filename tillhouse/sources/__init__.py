"""Source readers for Parquet tables, uploaded workbooks and CSV landing files."""
