"""streamtables: turn text, JSON and Avro message streams into queryable tables with Spark.

The library is a set of DataFrame-to-DataFrame operators (``operators``), column
expressions (``functions``), readers (``sources``), writers (``sinks``), streaming
helpers (``streaming``) and ready-made jobs (``plans``) that wire them together.
"""

import sys

__version__ = "0.1.0"


def _ship_by_value() -> None:
    """Send this package's Python code along with every UDF.

    Executors then need only PySpark and PyArrow, not an installed copy of the
    package, and always run the same code as the driver.
    """
    try:
        from pyspark import cloudpickle
    except ImportError:
        return
    cloudpickle.register_pickle_by_value(sys.modules[__name__])


_ship_by_value()
