"""The summary layer: one row of metrics per day, keyed by the date string."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, datediff, expr, lit

from parcelhouse.functions.times import valid_day
from parcelhouse.operators.distribution import distribution_by_day

# Customer lifecycle thresholds, in days since the last shipment.
ACTIVE_MAX_DAYS = 10
DORMANT_MIN_DAYS = 90
RETAINED_MAX_DAYS = 180
CHURNED_MIN_DAYS = 270


@dataclass(frozen=True)
class DailyDistribution:
    """Summarizes the daily distribution of detail rows across ``dimensions`` (label -> detail column)."""

    dimensions: Mapping[str, str]
    statistics: Sequence[str] = ("max", "min", "avg")
    with_total: bool = False

    def __call__(self, details: DataFrame) -> DataFrame:
        distribution = distribution_by_day(
            details, "day", self.dimensions, self.statistics, self.with_total
        )
        return distribution.withColumnRenamed("day", "id")


summarize_express_bills = DailyDistribution(
    {
        "type": "type",
        "dot": "dot_id",
        "channel": "order_channel_id",
        "terminal": "order_terminal_type",
    },
    with_total=True,
)
summarize_waybills = DailyDistribution(
    {
        "area": "area_id",
        "company": "sw_company_name",
        "dot": "dot_id",
        "route": "route_id",
        "tool": "tt_id",
        "ctype": "ctype",
    },
    with_total=True,
)
summarize_transport_records = DailyDistribution(
    {
        "sw": "sw_id",
        "dot": "dot_id",
        "route": "route_id",
        "ctype": "ctype",
        "package": "package_id",
        "area": "area_id",
        "company": "company_id",
    }
)
summarize_dot_vehicles = DailyDistribution(
    {"dot": "dot_id", "city": "city_id", "company": "company_id"},
    ("sum", "max", "min", "avg"),
)
summarize_warehouse_vehicles = DailyDistribution(
    {"ws": "ws_id", "city": "city_id", "company": "company_id"},
    ("sum", "max", "min", "avg"),
)


def compute_customer_metrics(cohorts: DataFrame) -> DataFrame:
    """Compute the customer metrics for each ``run_date``.

    Each row of ``cohorts`` counts the ``customers`` with the same ``registered`` and ``last_sent`` dates.
    Of those, ``senders`` have shipped at least once, with ``total_count`` shipments worth ``total_amount``.
    """

    def count_customers_sql(condition: str) -> str:
        return f"sum(IF({condition}, customers, 0))"

    return (
        cohorts.withColumn("idle", datediff("run_date", "last_sent"))
        .groupBy(expr("replace(CAST(run_date AS string), '-', '') AS id"))
        .agg(
            *map(
                expr,
                [
                    "sum(customers) AS customer_count",
                    f"{count_customers_sql('registered = run_date - 1')} AS addition_customer_count",
                    f"try_divide({count_customers_sql(f'idle <= {RETAINED_MAX_DAYS}')}, sum(customers)) AS preserve_rate",
                    f"{count_customers_sql(f'idle <= {ACTIVE_MAX_DAYS}')} AS active_customer_count",
                    count_customers_sql(
                        "registered BETWEEN trunc(run_date, 'month') AND run_date"
                    )
                    + " AS month_of_new_customer_count",
                    f"{count_customers_sql(f'idle BETWEEN {DORMANT_MIN_DAYS} AND {RETAINED_MAX_DAYS}')} AS sleep_customer_count",
                    f"{count_customers_sql(f'idle >= {CHURNED_MIN_DAYS}')} AS lose_customer_count",
                    "sum(senders) AS customer_bill_count",
                    "try_divide(sum(total_amount), sum(total_count)) AS customer_avg_amount",
                    "try_divide(sum(total_count), sum(senders)) AS avg_customer_bill_count",
                ],
            )
        )
    )


def summarize_customers(details: DataFrame, run_date: date) -> DataFrame:
    """Return one row for the run date covering new, retained, active, dormant and churned customers, and spend."""
    cohorts = details.select(
        lit(1).alias("customers"),
        col("first_sender_id").isNotNull().cast("int").alias("senders"),
        valid_day("reg_dt").alias("registered"),
        valid_day("last_sender_cdt").alias("last_sent"),
        "total_count",
        "total_amount",
    )
    empty_cohort = details.sparkSession.sql("SELECT 0 AS customers, 0 AS senders")
    cohorts = cohorts.unionByName(empty_cohort, allowMissingColumns=True)
    return compute_customer_metrics(
        cohorts.withColumn("run_date", lit(str(run_date)).cast("date"))
    )
