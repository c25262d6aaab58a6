"""Jobs over a table folder: each takes ``(spark, folder)`` and returns a DataFrame."""
