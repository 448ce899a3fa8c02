"""Stateful aggregation of each storm's fixes per month, from a report stream that may be out of order.

A correction can lower the peak wind, so the state holds the report ID and wind of every fix. Fixes are at least
a minute apart, so the state per month is bounded no matter how often a storm is reported or corrected.
"""

from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from stormlake.functions.times import utc_date
from stormlake.operators.fixes import IS_USABLE, parse_reports

MONTH_SUMMARY_SCHEMA = (
    "storm_id bigint, month int, observed_at timestamp, report_id bigint, status string, "
    "lat double, lon double, max_wind_knots int, fix_count bigint, peak_wind int"
)

# Lower than any non-null wind speed. A null would make pandas upcast an integer column to float.
_NULL_WIND_SENTINEL = -(2**31)
_STATE_SCHEMA = (
    "seconds array<bigint>, report_ids array<bigint>, winds array<int>, details string"
)
_CHANGE_SCHEMA = (
    "storm_id bigint, month int, second bigint, report_id bigint, wind int, details string, "
    "fix_count bigint, peak int"
)
_CHANGE_COLUMNS = pd.Index(column.split()[0] for column in _CHANGE_SCHEMA.split(", "))


def summarize_changed_months(reports_df: DataFrame) -> DataFrame:
    """Emit a ``MONTH_SUMMARY_SCHEMA`` row for each storm and month changed by a micro-batch. Requires update mode."""
    projected_df = (
        parse_reports(reports_df)
        .where(IS_USABLE)
        .selectExpr(
            "storm_id",
            f"unix_date(trunc({utc_date('observed_at')}, 'month')) AS month",
            "unix_seconds(observed_at) AS second",
            "report_id",
            f"coalesce(max_wind_knots, {_NULL_WIND_SENTINEL}) AS wind",
            "to_json(array(status, string(lat), string(lon))) AS details",
        )
    )
    # Spark builds a pandas Series for each column of each group, which costs far more than applying a
    # month's reports. Pack the state function's input into two string columns, which need no conversion.
    packed_df = projected_df.mapInArrow(
        _drop_superseded, projected_df.schema
    ).selectExpr(
        "concat_ws(' ', storm_id, month) AS storm_month",
        "concat_ws(' ', second, report_id, wind, details) AS report",
    )
    changes_df = packed_df.groupBy("storm_month").applyInPandasWithState(
        _update_month_state,
        _CHANGE_SCHEMA,
        _STATE_SCHEMA,
        "update",
        GroupStateTimeout.NoTimeout,
    )
    return changes_df.selectExpr(
        "*", "from_json(details, 'array<string>') AS fields"
    ).selectExpr(
        *("storm_id", "month", "timestamp_seconds(second) AS observed_at", "report_id"),
        *(
            "fields[0] AS status",
            "double(fields[1]) AS lat",
            "double(fields[2]) AS lon",
        ),
        f"nullif(wind, {_NULL_WIND_SENTINEL}) AS max_wind_knots",
        "fix_count",
        f"nullif(peak, {_NULL_WIND_SENTINEL}) AS peak_wind",
    )


def _drop_superseded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Keep the latest report per fix in each Arrow batch, so heavily corrected fixes do not skew the shuffle."""
    for batch in batches:
        sorted_reports = pa.table(batch).sort_by("report_id")
        grouped_by_fix = sorted_reports.append_column(
            "row", pa.array(range(len(sorted_reports)))
        ).group_by(["storm_id", "second"])
        yield from sorted_reports.take(
            grouped_by_fix.aggregate([("row", "max")])["row_max"]
        ).to_batches()


def _update_month_state(
    key: tuple, batches: Iterator[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    timestamps, report_ids, winds, latest_details = (
        state.get if state.exists else ([], [], [], None)
    )
    fixes = dict(zip(timestamps, zip(report_ids, winds)))
    latest_ts = max(timestamps, default=None)
    changed = False
    for batch in batches:
        for _, report in batch.to_numpy().tolist():
            ts, report_id, wind, details = report.split(" ", 3)
            ts = int(ts)
            report_id = int(report_id)
            wind = int(wind)
            if ts not in fixes or report_id > fixes[ts][0]:
                fixes[ts], changed = (report_id, wind), True
                if latest_ts is None or ts >= latest_ts:
                    latest_ts, latest_details = ts, details
    if changed:
        report_ids, winds = map(list, zip(*fixes.values()))
        state.update((list(fixes), report_ids, winds, latest_details))
        storm_id, month = map(int, key[0].split())
        change_row = (
            storm_id,
            month,
            latest_ts,
            *fixes[latest_ts],
            latest_details,
            len(fixes),
            max(winds),
        )
        yield pd.DataFrame([change_row], columns=_CHANGE_COLUMNS, dtype=object)
