"""The daily report: demand, visitor and customer metrics, and the JSON output document."""
