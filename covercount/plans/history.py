"""Read published reports as a table to track how their metrics change over time."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, get, inline, lag, lit, when

from covercount.report.archive import RETENTION_DAYS, ReportArchive


def build_monthly_history(
    archive: ReportArchive, as_of: date, days: int = RETENTION_DAYS
) -> DataFrame:
    """Return each monthly total and its ``change`` in the reports for the last ``days`` run dates.

    ``change`` is relative to the previous stored report, treating a missing month as 0, and is null
    for the oldest report in range. The unpartitioned window has one row per report, so at most
    ``days`` rows.
    """
    reports = archive.read(as_of - timedelta(days - 1), as_of)
    prev_monthly = lag("monthly").over(Window.orderBy("run_date"))
    entries = reports.withColumn("earlier", prev_monthly).select(
        "run_date", "earlier", inline("monthly")
    )
    same_month = F.filter(
        "earlier", lambda entry: entry["month"].eqNullSafe(col("month"))
    )
    prev_total = coalesce(get(same_month, 0)["total_visitors"], lit(0))
    change = when(col("earlier").isNotNull(), col("total_visitors") - prev_total)
    return entries.select("run_date", "month", "total_visitors", change.alias("change"))
