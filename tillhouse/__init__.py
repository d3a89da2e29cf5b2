"""Tillhouse: ingestion, data quality, reporting and inventory management for an online marketplace, on Spark."""

import sys

from pyspark import cloudpickle

from tillhouse.session import build_session, local_session
from tillhouse.sources.shop import Shop
from tillhouse.sources.store import Store

__all__ = ["Shop", "Store", "build_session", "local_session"]

# Pickle this package by value so its code ships with each task and executors don't need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
