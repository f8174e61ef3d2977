"""Ready-made queries: each takes ``(spark, tables_folder)`` and returns a DataFrame."""
