"""Aggregate events into time series panels, forecast the counts and evaluate the forecasts on Spark."""

import sys

from pyspark import cloudpickle

from tallycast.timeline import Timeline

__all__ = ["Timeline"]

# Pickle task functions by value, so executors need numpy and pyarrow but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
