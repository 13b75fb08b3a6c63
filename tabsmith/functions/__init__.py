"""Column expressions and small building blocks shared by the operators."""

from __future__ import annotations

import sys


def ship_by_value(module_name: str) -> None:
    """Pickle a module's functions by value when Spark sends them to Python workers.

    Python-side helpers (Pandas UDFs, grouped-map functions) then run on
    executors that do not have this package installed.
    """
    try:
        from pyspark import cloudpickle
    except ImportError:
        return
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
