"""Reports on the track table, which has one row per clean observation."""

from pyspark.sql import DataFrame

from stormlake.functions import named_columns
from stormlake.functions.geo import floor_to_grid
from stormlake.functions.times import parse_timestamp
from stormlake.functions.wind import (
    NON_HURRICANE_CATEGORY,
    CATEGORY_MIN_KNOTS,
    HURRICANE_KNOTS,
    MAJOR_HURRICANE_KNOTS,
    STATUS_CODES,
)
from stormlake.operators.fixes import with_position
from stormlake.operators.track_text import TRACK_COLUMNS

_YEAR = "int(substr(date, 1, 4))"
_COUNT_AND_PEAK_AGGS = {"record_count": "count(*)", "max_wind": "max(max_wind_knots)"}


def aggregate_count_and_peak(tracks: DataFrame, *keys: str) -> DataFrame:
    """Compute the observation count and maximum wind per key. Also supports streaming DataFrames."""
    return tracks.groupBy(*keys).agg(*named_columns(**_COUNT_AND_PEAK_AGGS))


def filter_major_hurricanes(tracks: DataFrame) -> DataFrame:
    """Return hurricane observations of category 3 or higher. The filter allows partition pruning."""
    major_categories = tuple(
        name
        for name, min_knots in CATEGORY_MIN_KNOTS.items()
        if min_knots >= MAJOR_HURRICANE_KNOTS
    )
    return tracks.filter(f"status = 'HU' AND category IN {major_categories}")


def run_integrity_checks(tracks: DataFrame) -> DataFrame:
    """Check for data quality issues that cleaning does not remove, returning each check's failing row count."""
    failure_conditions = {
        "negative_wind": "max_wind_knots < 0",
        "undocumented_status": f"status NOT IN {STATUS_CODES}",
        "invalid_time": f"{parse_timestamp('date', 'time')} IS NULL",
        "unknown_position": "lat IS NULL",
        "status_wind_conflict": (
            f"if(max_wind_knots < {HURRICANE_KNOTS}, status = 'HU', status IN ('TS', 'TD'))"
        ),
    }
    failure_counts = {
        name: f"sum(if({condition}, copies, 0))"
        for name, condition in failure_conditions.items()
    }
    failure_counts["repeated_row"] = "sum(copies - 1)"
    distinct_rows = tracks.groupBy(*TRACK_COLUMNS).agg(
        *named_columns(copies="count(*)")
    )
    totals = with_position(distinct_rows).agg(
        *named_columns(**failure_counts, total_rows="sum(copies)")
    )
    checks = totals.fillna(0).unpivot(
        "total_rows", list(failure_counts), "check_name", "failing_rows"
    )
    return checks.select("check_name", "failing_rows", "total_rows")


def compute_partition_totals(tracks: DataFrame) -> DataFrame:
    """Compute the count, max and mean wind by status and category, with subtotals and a grand total."""
    # Pre-aggregate to the few partition totals, because the cube expands its input fourfold.
    partition_totals = tracks.groupBy("status", "category").agg(
        *named_columns(**_COUNT_AND_PEAK_AGGS, wind_sum="sum(max_wind_knots)")
    )
    totals = partition_totals.cube("status", "category").agg(
        *named_columns(
            level="array('pair', 'status', 'category', 'total')[int(grouping_id())]",
            record_count="sum(record_count)",
            max_wind="max(max_wind)",
            wind_sum="sum(wind_sum)",
        )
    )
    return totals.filter("record_count > 0").selectExpr(
        "level",
        "coalesce(status, 'ALL') AS status",
        "coalesce(category, 'ALL') AS category",
        "record_count",
        "max_wind",
        "wind_sum / record_count AS mean_wind",
    )


def count_by_year(tracks: DataFrame) -> DataFrame:
    """Compute each year's observation count per wind category and its maximum wind."""
    counts = {
        name.lower(): f"count_if(category = '{name}')"
        for name in (NON_HURRICANE_CATEGORY, *CATEGORY_MIN_KNOTS)
    }
    return tracks.groupBy(*named_columns(year=_YEAR)).agg(
        *named_columns(**counts, max_wind="max(max_wind_knots)")
    )


def build_density_grid(tracks: DataFrame) -> DataFrame:
    """Compute observation counts and wind statistics per one-degree grid cell."""
    cell_key = named_columns(
        cell_lat=floor_to_grid("lat", 1), cell_lon=floor_to_grid("lon", 1)
    )
    agg_exprs = named_columns(
        record_count="count(*)",
        hurricane_count=f"count_if(max_wind_knots >= {HURRICANE_KNOTS})",
        max_wind="max(max_wind_knots)",
        mean_wind="avg(max_wind_knots)",
    )
    return (
        with_position(tracks)
        .filter("lat IS NOT NULL")
        .groupBy(*cell_key)
        .agg(*agg_exprs)
    )


def estimate_wind_quantiles(tracks: DataFrame, rank_error: float = 1e-3) -> DataFrame:
    """Estimate the median, 90th and 99th percentile wind per status and decade with mergeable sketches.

    Each estimate is an observed value whose rank is off by at most ``rank_error`` times the group size.
    """
    percentiles = f"approx_percentile(max_wind_knots, array(0.5, 0.9, 0.99), {round(1 / rank_error)})"
    groups = tracks.groupBy(
        "status", *named_columns(decade=f"int({_YEAR} div 10 * 10)")
    )
    return groups.agg(
        *named_columns(record_count="count(*)", winds=percentiles)
    ).selectExpr(
        "status",
        "decade",
        "record_count",
        "winds[0] AS p50",
        "winds[1] AS p90",
        "winds[2] AS p99",
    )


def compute_drift(before: DataFrame, after: DataFrame) -> DataFrame:
    """Compare the record count and maximum wind of two track tables for every status and category in either."""
    join_key = ["status", "category"]
    previous_totals = aggregate_count_and_peak(before, *join_key).toDF(
        *join_key, "previous_count", "previous_max_wind"
    )
    joined = aggregate_count_and_peak(after, *join_key).join(
        previous_totals, join_key, "full"
    )
    return joined.fillna(0, ["record_count", "previous_count"])
