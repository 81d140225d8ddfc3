"""Company call activity trends and approximate aggregates for reach and call duration."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    date_format,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lag,
    lit,
    percentile_approx,
    weekday,
    when,
    xxhash64,
    zeroifnull,
)

from meetmill.functions.dates import truncate_to_month
from meetmill.operators.common import filter_extracted, union_all, join_extracted_calls

# 2^14 HyperLogLog buckets give distinct counts a relative standard error of about 0.8%.
SKETCH_PRECISION = 14
# Approximate percentiles have a rank error of at most 1/1000 of the call count.
PERCENTILE_ACCURACY = 1000


def _company_calls(calls: DataFrame) -> DataFrame:
    return filter_extracted(calls).filter(col("company_domain").isNotNull())


def _company_calls_with_duration(calls: DataFrame) -> DataFrame:
    return _company_calls(calls).filter(col("duration_minutes").isNotNull())


def activity_patterns(calls: DataFrame) -> DataFrame:
    """Count calls per company and weekday (Monday is 1), with each weekday's share of the company's total."""
    weekdays = (
        _company_calls(calls)
        .groupBy("company_domain", (weekday("call_date") + 1).alias("weekday"))
        .agg(
            F.count("*").alias("call_count"),
            F.sum("duration_minutes").alias("total_duration"),
        )
    )
    company_total = F.sum("call_count").over(Window.partitionBy("company_domain"))
    return weekdays.withColumn("call_share", col("call_count") / company_total)


def duration_trend(calls: DataFrame) -> DataFrame:
    """Compute mean and exact median call duration per company and month, with the previous calendar month's mean.

    The median is computed from a histogram, so each group needs one row per distinct duration regardless of call volume.
    """
    histogram = (
        _company_calls_with_duration(calls)
        .groupBy(
            "company_domain",
            truncate_to_month("call_date").alias("month"),
            "duration_minutes",
        )
        .agg(F.count("*").alias("calls"))
    )
    minutes = col("duration_minutes")
    count = col("calls")
    month_window = Window.partitionBy("company_domain", "month").orderBy(minutes)
    cumulative = histogram.withColumns(
        {
            "twice_so_far": F.sum(count).over(month_window) * 2,
            "in_month": F.sum(count).over(
                month_window.rowsBetween(
                    Window.unboundedPreceding, Window.unboundedFollowing
                )
            ),
        }
    )
    lower_median = F.min(when(col("twice_so_far") >= col("in_month"), minutes))
    upper_median = F.min(when(col("twice_so_far") > col("in_month"), minutes))
    monthly = cumulative.groupBy("company_domain", "month").agg(
        F.sum(count).alias("timed_calls"),
        (F.sum(count * minutes) / F.sum(count)).alias("avg_duration"),
        (lower_median / 2 + upper_median / 2).alias("median_duration"),
    )
    company_window = Window.partitionBy("company_domain").orderBy("month")
    is_consecutive = lag("month").over(company_window) == add_months("month", -1)
    return monthly.withColumn(
        "previous_avg_duration",
        when(is_consecutive, lag("avg_duration").over(company_window)),
    )


def approx_duration_percentiles(calls: DataFrame) -> DataFrame:
    """Estimate each company's p50, p90 and p99 call durations using mergeable sketches."""
    return (
        _company_calls_with_duration(calls)
        .groupBy("company_domain")
        .agg(
            F.count("*").alias("timed_calls"),
            percentile_approx(
                "duration_minutes", [0.5, 0.9, 0.99], PERCENTILE_ACCURACY
            ).alias("p"),
        )
        .selectExpr(
            "company_domain", "timed_calls", "p[0] AS p50", "p[1] AS p90", "p[2] AS p99"
        )
    )


def approx_monthly_reach(calls: DataFrame, participants: DataFrame) -> DataFrame:
    """Estimate distinct hosts, companies and participants per month and across ``all`` months.

    The overall row merges the monthly sketches, which avoids rescanning the tables and double counting.
    """
    period = date_format("call_date", "yyyy-MM").alias("period")
    metrics = {
        "approx_hosts": "host_name",
        "approx_companies": "company_domain",
        "approx_participants": "name",
    }
    activity = union_all(
        [
            filter_extracted(calls).select(period, "id", "host_name", "company_domain"),
            join_extracted_calls(participants, calls, period).select("period", "name"),
        ]
    )
    monthly = activity.groupBy("period").agg(
        F.count("id").alias("total_calls"),
        *(_hll_sketch(col(source)).alias(name) for name, source in metrics.items()),
    )
    overall = monthly.agg(
        lit("all").alias("period"),
        zeroifnull(F.sum("total_calls")).alias("total_calls"),
        *(hll_union_agg(name).alias(name) for name in metrics),
    )
    return monthly.unionByName(overall).withColumns(
        {name: hll_sketch_estimate(name) for name in metrics}
    )


def _hll_sketch(text: Column) -> Column:
    # HLL sketches ignore empty strings, which are valid values here. Hash first so that they are counted.
    return hll_sketch_agg(when(text.isNotNull(), xxhash64(text)), SKETCH_PRECISION)
