"""End-to-end jobs.  Each ``*_job`` takes (spark, tables_dir) and returns a DataFrame."""
