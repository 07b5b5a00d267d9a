"""Column expressions and the few vectorised UDFs the jobs need."""

from __future__ import annotations

import sys


def ship_by_value(module_name: str) -> None:
    """Pickle a module's functions by value when they are sent to Python workers.

    UDFs defined here then reach executors whether or not this package is
    installed on them.
    """
    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules[module_name])
