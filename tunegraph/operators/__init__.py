"""Spark operators of the graph ETL: cleaning, extraction, loading, queries."""
