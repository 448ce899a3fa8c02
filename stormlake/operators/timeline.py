"""Time-bounded lookback and lookahead window operations that tolerate skewed keys.

Each key's timeline is partitioned into blocks of a few weeks, and rows near a boundary are replicated
into the adjacent block. A single shuffle then serves any number of lookups, and a hot key is still
spread over many tasks.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame

from stormlake.functions import named_columns
from stormlake.functions.times import epoch_period_index
from stormlake.operators.ordered import OrderedSeries

BLOCK_DURATION = timedelta(days=64)

_ZERO_OFFSET = timedelta(0)
_MICROSECOND = timedelta(microseconds=1)


@dataclass(frozen=True)
class WindowLookup:
    """A window expression that reads the rows from ``start`` to ``end``, relative to the current row."""

    start: timedelta
    end: timedelta
    over: Callable[[str], str]


def time_series(keys: Sequence[str], time: str) -> OrderedSeries:
    """Return a series ordered by time within each key, for scans with unbounded lookback."""
    return OrderedSeries(tuple(keys), (time,), epoch_period_index(time, BLOCK_DURATION))


def value_at(value: str, offset: timedelta) -> WindowLookup:
    """Look up the value in the row exactly ``offset`` away, if any. A negative offset looks back."""
    frame = f"RANGE BETWEEN {_frame_bound(offset)} AND {_frame_bound(offset)}"
    return WindowLookup(
        offset, offset, lambda window: f"first({value}) OVER ({window} {frame})"
    )


def value_before(value: str, max_gap: timedelta) -> WindowLookup:
    """Look up the previous non-null value, if it is at most ``max_gap`` earlier."""
    return WindowLookup(
        -max_gap,
        _ZERO_OFFSET,
        lambda window: _neighbour_value("lag", value, max_gap, window),
    )


def value_after(value: str, max_gap: timedelta) -> WindowLookup:
    """Look up the next non-null value, if it is at most ``max_gap`` later."""
    return WindowLookup(
        _ZERO_OFFSET,
        max_gap,
        lambda window: _neighbour_value("lead", value, max_gap, window),
    )


def with_lookups(
    rows: DataFrame, keys: Sequence[str], time: str, **lookups: WindowLookup
) -> DataFrame:
    """Add one column per lookup. ``time`` must be non-null and unique within each key."""
    min_offset = _to_micros(
        min(_ZERO_OFFSET, *(lookup.start for lookup in lookups.values()))
    )
    max_offset = _to_micros(
        max(_ZERO_OFFSET, *(lookup.end for lookup in lookups.values()))
    )
    blocks = f"sequence({_block_index(f'_time - {max_offset}')}, {_block_index(f'_time - {min_offset}')})"
    window = f"PARTITION BY {', '.join((*keys, '_block'))} ORDER BY _time"
    return (
        rows.selectExpr("*", f"unix_micros({time}) AS _time")
        .selectExpr("*", f"explode({blocks}) AS _block")
        .select(
            "*",
            *named_columns(
                **{name: lookup.over(window) for name, lookup in lookups.items()}
            ),
        )
        .filter(f"_block = {_block_index('_time')}")
        .drop("_block", "_time")
    )


def find_bracketing_rows(
    probes: DataFrame,
    probe_time: str,
    targets: DataFrame,
    target_time: str,
    keys: Sequence[str],
    tolerance: timedelta,
) -> DataFrame:
    """As-of join each distinct key and time of ``probes`` to its preceding and following targets.

    Returns ``keys``, ``probe_time`` and the structs ``earlier`` and ``later``, which hold the targets'
    non-key columns and are null beyond ``tolerance``. An exact match fills both structs. If several
    targets share a timestamp, the one that sorts first is used. Rows with the same key and timestamp
    are combined before the shuffle, so any number of them may share it.
    """
    payload_cols = [
        target_time,
        *(c for c in targets.columns if c not in (*keys, target_time)),
    ]
    probe_rows = probes.selectExpr(*keys, probe_time, "true AS asked")
    target_rows = targets.selectExpr(
        *keys,
        f"{target_time} AS {probe_time}",
        f"struct({', '.join(payload_cols)}) AS target",
    )
    per_timestamp = (
        probe_rows.unionByName(target_rows, allowMissingColumns=True)
        .groupBy(*keys, probe_time)
        .agg(*named_columns(asked="any(asked)", target="min(target)"))
    )
    bracketed = with_lookups(
        per_timestamp,
        keys,
        probe_time,
        before=value_before("target", tolerance),
        after=value_after("target", tolerance),
    )
    return bracketed.filter("asked").selectExpr(
        *keys,
        probe_time,
        "coalesce(target, before) AS earlier",
        "coalesce(target, after) AS later",
    )


def nearest_in_time(
    probes: DataFrame,
    probe_time: str,
    targets: DataFrame,
    target_time: str,
    keys: Sequence[str],
    tolerance: timedelta,
) -> DataFrame:
    """Like ``find_bracketing_rows``, but return only the ``nearest`` target. Ties go to the earlier one."""
    bracketed = find_bracketing_rows(
        probes, probe_time, targets, target_time, keys, tolerance
    )
    later_is_closer = (
        f"unix_micros(later.{target_time}) + unix_micros(earlier.{target_time}) "
        f"< 2 * unix_micros({probe_time})"
    )
    nearest = f"if({later_is_closer} OR earlier IS NULL, later, earlier)"
    return bracketed.selectExpr(*keys, probe_time, f"{nearest} AS nearest")


def _neighbour_value(
    window_func: str, value: str, max_gap: timedelta, window: str
) -> str:
    neighbour_time = (
        f"{window_func}(if({value} IS NULL, NULL, _time)) IGNORE NULLS OVER ({window})"
    )
    neighbour_value = f"{window_func}({value}) IGNORE NULLS OVER ({window})"
    return f"if(abs({neighbour_time} - _time) <= {_to_micros(max_gap)}, {neighbour_value}, NULL)"


def _to_micros(duration: timedelta) -> int:
    return duration // _MICROSECOND


def _block_index(micros: str) -> str:
    return f"floor(({micros}) / {_to_micros(BLOCK_DURATION)})"


def _frame_bound(offset: timedelta) -> str:
    return f"{abs(_to_micros(offset))}L {'PRECEDING' if offset < _ZERO_OFFSET else 'FOLLOWING'}"
