"""Credit usage reports: quotas, per-query cost allocation and forecasting. Duplicate readings count once."""

from __future__ import annotations

from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    count,
    explode,
    expr,
    greatest,
    lit,
    sequence,
    struct,
    unix_date,
    when,
)

from quayside.functions.money import TOTAL_TYPE, zero_if_null, sum_amounts
from quayside.functions.times import start_of_month
from quayside.operators.joins import lookup_join
from quayside.operators.ordered import SlicedOrder, running_sum
from quayside.workspace import materialize

WAREHOUSE_DAY = ("warehouse_name", "usage_date")
WAREHOUSE_MONTH = ("warehouse_name", "usage_month")


@dataclass(frozen=True)
class Quota:
    """A warehouse's credit limit per calendar month, and the percentage threshold for each alert."""

    credits: Decimal
    alerts: tuple[tuple[str, int], ...] = (("NOTIFY", 75), ("SUSPEND", 100))

    def alerts_reached(self, credits_used: Column) -> list[Column]:
        """Return one column per alert, highest threshold first: its name if ``credits_used`` reaches it, else null."""
        sorted_alerts = sorted(self.alerts, key=lambda alert: -alert[1])
        return [
            when(credits_used >= self.credits * percent / 100, name)
            for name, percent in sorted_alerts
        ]

    def state(self, credits_used: Column) -> Column:
        """Return the highest alert that ``credits_used`` triggers, or OK."""
        return coalesce(*self.alerts_reached(credits_used), lit("OK"))


# Default quota for every warehouse; callers can override it.
MONTHLY_QUOTA = Quota(Decimal(5))


def get_valid_readings(usage: DataFrame) -> DataFrame:
    """Filter to readings with a non-null warehouse and credit amount, and add ``usage_month``."""
    valid_readings = usage.where("warehouse_name IS NOT NULL AND credits IS NOT NULL")
    return valid_readings.withColumn("usage_month", start_of_month(col("used_at")))


def with_usage_date(query_history: DataFrame) -> DataFrame:
    """Filter to queries with a non-null warehouse, and add their start date as ``usage_date``."""
    return query_history.where("warehouse_name IS NOT NULL").withColumn(
        "usage_date", col("start_time").cast("date")
    )


def compute_daily_credits(usage: DataFrame) -> DataFrame:
    """Sum ``credits`` for each warehouse and day that has readings. The sum is null if all amounts are null."""
    readings = usage.where("warehouse_name IS NOT NULL").selectExpr(
        "usage_id", "warehouse_name", "CAST(used_at AS date) AS usage_date", "credits"
    )
    return (
        readings.distinct()
        .groupBy(*WAREHOUSE_DAY)
        .agg(sum_amounts("credits").alias("credits"))
    )


def find_quota_alerts(usage: DataFrame, quota: Quota = MONTHLY_QUOTA) -> DataFrame:
    """Return the first reading per warehouse and month at which the running total reaches each alert threshold."""
    readings = get_valid_readings(usage)
    sort_columns = ["used_at", "usage_id"]
    running_totals = SlicedOrder(readings, WAREHOUSE_MONTH, sort_columns).scan(
        readings.distinct(), {"used": running_sum(col("credits"))}
    )
    return (
        running_totals.withColumn(
            "alert", explode(array(*quota.alerts_reached(col("used"))))
        )
        .where("alert IS NOT NULL")
        .groupBy(*WAREHOUSE_MONTH, "alert")
        .agg(
            F.min(
                struct(
                    *sort_columns, col("used").cast(TOTAL_TYPE).alias("credits_used")
                )
            ).alias("first")
        )
        .selectExpr(
            *WAREHOUSE_MONTH,
            "alert",
            "first.usage_id",
            "first.used_at AS reached_at",
            "first.credits_used",
        )
    )


def summarize_queries_past_quota(
    usage: DataFrame, query_history: DataFrame, quota: Quota = MONTHLY_QUOTA
) -> DataFrame:
    """Return when each warehouse exhausted a month's quota, with the count and run time of later queries that month."""
    exhaustion_alerts = find_quota_alerts(
        usage, Quota(quota.credits, (("USED_UP", 100),))
    )
    exhausted_quotas = materialize(
        exhaustion_alerts.select(*WAREHOUSE_MONTH, "reached_at")
    )
    queries = query_history.withColumn("usage_month", start_of_month(col("start_time")))
    over_quota_stats = (
        lookup_join(queries, exhausted_quotas, WAREHOUSE_MONTH)
        .where("start_time > reached_at")
        .groupBy(*WAREHOUSE_MONTH)
        .agg(
            count("*").alias("late_queries"),
            F.sum("total_elapsed_time").alias("late_elapsed_ms"),
        )
    )
    return exhausted_quotas.join(
        over_quota_stats, list(WAREHOUSE_MONTH), "left"
    ).fillna(0)


def allocate_query_credits(query_history: DataFrame, usage: DataFrame) -> DataFrame:
    """Allocate each warehouse's daily credits to its queries in proportion to their run time."""
    queries = with_usage_date(query_history).where("total_elapsed_time > 0")
    daily_totals = (
        queries.groupBy(*WAREHOUSE_DAY)
        .agg(F.sum("total_elapsed_time").alias("day_ms"))
        .join(compute_daily_credits(usage), list(WAREHOUSE_DAY), "left")
        .select(*WAREHOUSE_DAY, "day_ms", zero_if_null("credits").alias("day_credits"))
    )
    return lookup_join(queries, materialize(daily_totals), WAREHOUSE_DAY).selectExpr(
        "query_id",
        *WAREHOUSE_DAY,
        "day_credits",
        "double(day_credits) * total_elapsed_time / day_ms AS query_credits",
    )


def forecast_usage(
    usage: DataFrame, days_ahead: int, quota: Quota = MONTHLY_QUOTA
) -> DataFrame:
    """Fit a linear trend to each warehouse's daily credits over the whole metered period, and extrapolate it.

    Days without readings count as zero. With the day index centered on the period's midpoint, the least-squares
    fit needs only two sums. Missing days contribute to neither, so they are never generated.
    """
    readings = get_valid_readings(usage)
    epoch_day = unix_date(col("used_at").cast("date"))
    first_day, last_day = (
        bound or 0 for bound in readings.agg(F.min(epoch_day), F.max(epoch_day)).first()
    )
    n_days = last_day - first_day + 1

    # Doubling the offset from the midpoint makes it an integer, which keeps the sum exact.
    half_day_offset = (2 * epoch_day - (first_day + last_day)).alias("half_days")
    regression_sums = (
        readings.select("usage_id", "warehouse_name", "credits", half_day_offset)
        .distinct()
        .groupBy("warehouse_name")
        .agg(
            sum_amounts("credits").alias("credits_used"),
            expr("double(sum(credits * half_days)) / 2").alias("moment"),
        )
    )
    daily_mean = col("credits_used").cast("double") / n_days
    slope = col("moment") / (n_days * (n_days**2 - 1) / 12) if n_days > 1 else lit(0.0)
    forecast = aggregate(
        sequence(lit(1), lit(days_ahead)),
        lit(0.0),
        lambda acc, step: acc
        + greatest(daily_mean + slope * ((n_days - 1) / 2 + step), lit(0.0)),
    )
    forecast_df = regression_sums.withColumns(
        {"daily_trend": slope, "forecast_credits": forecast}
    ).drop("moment")
    return forecast_df.withColumn(
        "quota_share", col("forecast_credits") / float(quota.credits)
    )
