"""End-to-end jobs over the tables folder: each takes (spark, tables_dir)."""
