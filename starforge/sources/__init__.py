"""Reading and writing text files, CSV, Parquet tables and relational databases."""
