"""Ingest, clean, store, analyse and forecast storm tracks and satellite imagery with Spark."""

import sys

from pyspark import cloudpickle

from stormlake.plans.workflows import build_lake, run
from stormlake.settings import Settings
from stormlake.sources.lake import Lake
from stormlake.sources.raw_zone import RawZone

__all__ = ["Lake", "RawZone", "Settings", "build_lake", "run"]

# Pickle the few functions that run in Python workers by value, so the executors do not
# need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
