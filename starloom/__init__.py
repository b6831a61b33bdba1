"""starloom: dimensional ETL on Spark."""
