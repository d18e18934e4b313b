"""Reading and writing: schemas, Parquet tables, text exports, reports and versioned tables."""
