"""Linear trend forecasting of monthly bookings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from ledgerfold.catalog import job
from ledgerfold.changes.log import IS_BOOKING, bookings
from ledgerfold.plans.figures import ENTITY, HAS_REPORTED_STATUS
from ledgerfold.sources.tables import read_table


def booking_trends(changes: DataFrame) -> DataFrame:
    """Fit a least-squares trend to monthly booked value per entity and status, and forecast the next month.

    All series span the earliest through the latest booking month. Months without bookings count as 0 and do not
    affect the two sums used in the fit, so no gap filling is needed.
    """
    changes = changes.filter(HAS_REPORTED_STATUS)
    changes = changes.withColumn(
        "month", expr("year(changed_at) * 12L + month(changed_at) - 1")
    )
    month_range = (
        changes.filter(IS_BOOKING)
        .selectExpr("struct(min(month) AS first, max(month) AS last)")
        .scalar()
    )
    # Exact decimal sums avoid catastrophic cancellation when subtracting the slope's two large terms.
    amount = "CAST(coalesce(value, 0) AS DECIMAL(19, 0))"
    sums = (
        bookings(changes, [ENTITY, "status", "month", "value"])
        .groupBy(ENTITY, "status")
        .agg(expr(f"sum({amount}) AS total"), expr(f"sum({amount} * month) AS moment"))
    )
    fitted = (
        sums.withColumn("span", month_range)
        .withColumn("months", expr("span.last - span.first + 1"))
        .withColumn(
            "tilt",
            expr("CAST(2 * moment - (span.first + span.last) * total AS DOUBLE)"),
        )
        .withColumn(
            "monthly_slope",
            expr("IF(months = 1, 0, 6 * tilt / (months * (months * months - 1)))"),
        )
    )
    return fitted.selectExpr(
        ENTITY,
        "status",
        "make_date((span.last + 1) DIV 12, (span.last + 1) % 12 + 1, 1) AS forecast_month",
        "monthly_slope",
        "CAST(total AS DOUBLE) / months + monthly_slope * (months + 1) / 2 AS forecast_value",
    )


@job
def forecast_entity_bookings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the trend of each entity's monthly new ARAP and ACCR value, and forecast the next month."""
    return booking_trends(read_table(spark, data_dir, "invoice_changes"))
