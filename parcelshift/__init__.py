"""Measure the impact of operational changes on shipping cost with Spark."""

import sys

from pyspark import cloudpickle

from parcelshift.settings import (
    Clock,
    CostRules,
    Estimation,
    Outcomes,
    Period,
    Reports,
    Scope,
    Study,
)

__all__ = [
    "Clock",
    "CostRules",
    "Estimation",
    "Outcomes",
    "Period",
    "Reports",
    "Scope",
    "Study",
]

# Pickle the few functions that run in Python tasks by value, so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
