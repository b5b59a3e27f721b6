"""seriescast: keyed time-series forecasting and telemetry analytics on Apache Spark.

Every operator is DataFrame-in, DataFrame-out.  Series are identified by key
columns (``keys``) and ordered by a timestamp column (``ts``); fitting runs as
Spark aggregations whose small per-series results are solved on executors.
"""

import sys

__all__ = ["functions", "operators", "plans", "sources", "streaming"]


def _pickle_by_value() -> None:
    """Ship the package's functions inside the Python tasks that use them.

    Pandas functions (``mapInPandas``/``applyInPandas``) defined here are
    serialised with their code, so executors need no installed copy of the
    package.
    """
    try:
        from pyspark import cloudpickle
    except ImportError:
        return
    cloudpickle.register_pickle_by_value(sys.modules[__name__])


_pickle_by_value()
