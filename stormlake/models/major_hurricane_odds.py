"""Estimate the probability that a storm reaches major hurricane strength, using an absorbing Markov chain."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from stormlake.functions.geo import floor_to_grid
from stormlake.functions.times import is_synoptic
from stormlake.functions.wind import MAJOR_HURRICANE_KNOTS
from stormlake.operators.fixes import FIX_KEY, STORM_TIME_SERIES

_WIND_BAND_KNOTS, _LAT_BAND_DEGREES = 10, 5
_LAT_BANDS_PER_WIND = 100
_MAJOR_STATE = 1 << 20


def estimate_major_hurricane_probability(fixes: DataFrame) -> DataFrame:
    """Return the fix count and probability of reaching major strength for each sub-major wind and latitude band.

    A storm transitions between states at synoptic times until it becomes major or ends. Spark counts
    the transitions. Valid winds and latitudes give at most 380 states, so the counts form a small linear
    system regardless of the input size.
    """
    synoptic_fixes = fixes.filter(
        f"max_wind_knots IS NOT NULL AND lat IS NOT NULL AND {is_synoptic('observed_at')}"
    )
    wind_band = f"int(floor(max_wind_knots / {_WIND_BAND_KNOTS}) * {_WIND_BAND_KNOTS})"
    state_expr = f"{wind_band} * {_LAT_BANDS_PER_WIND} + {floor_to_grid('abs(lat)', _LAT_BAND_DEGREES)}"
    states = synoptic_fixes.selectExpr(
        *FIX_KEY,
        f"if(max_wind_knots < {MAJOR_HURRICANE_KNOTS}, {state_expr}, {_MAJOR_STATE}) AS state",
    )
    transitions = STORM_TIME_SERIES.with_previous(states, origin="state").fillna(
        {"origin": _MAJOR_STATE}
    )
    counts = transitions.groupBy("origin", "state").count().toArrow()
    return fixes.sparkSession.createDataFrame(
        _solve_absorption_probabilities(
            *(column.to_numpy() for column in counts.columns)
        )
    )


def _solve_absorption_probabilities(
    from_states: np.ndarray, to_states: np.ndarray, counts: np.ndarray
) -> pa.Table:
    """Solve for each transient state's probability of absorption into ``_MAJOR_STATE``.

    ``_MAJOR_STATE`` sorts last. As a source state it also marks the start of a storm, and is ignored.
    """
    state_codes = np.unique(np.append(to_states, _MAJOR_STATE))
    count_matrix = np.zeros((len(state_codes), len(state_codes)), np.int64)
    count_matrix[
        np.searchsorted(state_codes, from_states),
        np.searchsorted(state_codes, to_states),
    ] = counts
    fix_count = count_matrix.sum(axis=0)[:-1]
    transient_counts = count_matrix[:-1, :-1]
    absorption_counts = count_matrix[:-1, -1]

    # Solve only for states that can reach major strength, so the others stay at exactly 0.
    can_reach_major = absorption_counts > 0
    while (
        expanded := can_reach_major | (transient_counts @ can_reach_major > 0)
    ).sum() > can_reach_major.sum():
        can_reach_major = expanded
    coefficients = (np.diag(fix_count) - transient_counts)[
        np.ix_(can_reach_major, can_reach_major)
    ]
    probability = np.zeros(len(fix_count))
    probability[can_reach_major] = np.linalg.solve(
        coefficients, absorption_counts[can_reach_major]
    ).clip(0, 1)

    wind_band, lat_band = np.divmod(
        state_codes[:-1].astype(np.int32), _LAT_BANDS_PER_WIND
    )
    return pa.table(
        {
            "wind_band": wind_band,
            "lat_band": lat_band,
            "fix_count": fix_count,
            "probability": probability,
        }
    )
