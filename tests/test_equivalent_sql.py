"""Check that each query with a SQL equivalent returns exactly the same rows as that SQL in DuckDB."""

import pytest

from stormlake.plans import (
    acquire,
    clouds,
    equivalent_sql,
    forecasts,
    imagery,
    storms,
    tracks,
)
from stormlake.streaming import replays
from tests.comparison import assert_matches_sql

_MODULES = (acquire, tracks, imagery, storms, clouds, forecasts, replays)
_STATEMENTS = equivalent_sql.load_statements()


@pytest.mark.parametrize("name", _STATEMENTS)
def test_query_matches_equivalent_sql(spark, data_dir, name):
    query = next(getattr(module, name) for module in _MODULES if hasattr(module, name))
    assert assert_matches_sql(query(spark, data_dir), _STATEMENTS[name], data_dir) > 0
