"""Readers and writers: table folders, Parquet/CSV files, landing listings, JDBC."""
