"""Analytics beyond the daily report, implemented as DataFrame transformations."""
