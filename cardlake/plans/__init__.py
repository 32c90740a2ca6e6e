"""Jobs over the catalog's tables: each takes (spark, tables_dir) and returns a DataFrame."""
