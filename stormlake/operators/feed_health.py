"""Latency and correction metrics for the live feed."""

from pyspark.sql import DataFrame

from stormlake.functions import named_columns
from stormlake.functions.times import utc_date
from stormlake.operators.fixes import FIX_KEY, IS_USABLE
from stormlake.operators.ordered import OrderedSeries, weighted_quantile


def compute_feed_latency(parsed_reports: DataFrame) -> DataFrame:
    """Compute the fix count, corrected fix count and first-report latency per observation year.

    Latency is measured in whole minutes. Percentiles are exact and computed from a latency histogram.
    """
    fixes = (
        parsed_reports.filter(IS_USABLE)
        .groupBy(*FIX_KEY)
        .agg(
            *named_columns(
                first_at="min(received_at)", corrected="min(report_id) < max(report_id)"
            )
        )
    )
    latency_counts = fixes.groupBy(
        *named_columns(
            year=f"year({utc_date('observed_at')})",
            minutes="floor((unix_seconds(first_at) - unix_seconds(observed_at)) / 60)",
        )
    ).agg(*named_columns(fixes="count(*)", corrected="count_if(corrected)"))
    latency_series = OrderedSeries(("year",), ("minutes",), "shiftright(minutes, 16)")
    return (
        latency_series.with_cumulative_weight(latency_counts, "fixes")
        .groupBy("year")
        .agg(
            *named_columns(
                fix_count="sum(fixes)",
                corrected_count="sum(corrected)",
                median_minutes=weighted_quantile("minutes", 0.5),
                p95_minutes=weighted_quantile("minutes", 0.95),
                longest_minutes="max(minutes)",
            )
        )
    )
