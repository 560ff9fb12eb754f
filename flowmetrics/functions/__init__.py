"""Column expressions (dates, hashing, text typing) built on native Spark functions."""
