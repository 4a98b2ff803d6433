"""scanlake: cohort analytics for volumetric brain scans on Apache Spark.

The package turns a cohort of scan sessions (clinical records, a file
listing, decoded volume headers and planes, stored features, predictions
and training logs) into cleaned tables, per-volume features, subject-safe
splits, balanced training sets, fitted MLlib models and evaluation tables.
Every operator is a ``DataFrame -> DataFrame`` function.
"""

__all__ = ["session", "sources", "functions", "operators", "plans", "streaming"]

import sys as _sys

try:
    # Ship this package's functions to Python workers by value, so Arrow and
    # pandas kernels run on executors that do not have the package installed.
    from pyspark import cloudpickle as _cloudpickle

    _cloudpickle.register_pickle_by_value(_sys.modules[__name__])
except Exception:  # pragma: no cover - older pyspark without the hook
    pass
