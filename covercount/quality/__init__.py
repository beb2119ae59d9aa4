"""Data quality checks on the source tables, used to assess the reliability of report metrics."""
