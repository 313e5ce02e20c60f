"""Readers and writers for CSV deliveries, Parquet tables, the warehouse and relational databases."""
