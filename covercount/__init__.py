"""Analytics for a table-booking service, written as PySpark jobs."""
