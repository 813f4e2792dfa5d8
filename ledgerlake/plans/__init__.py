"""Jobs: each takes ``(spark, root)`` and returns a DataFrame built from the tables under ``root``."""
