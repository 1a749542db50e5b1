"""Forecasting, text enrichment and tabular machine learning as Spark jobs.

``functions`` provides column expressions, ``operators`` provides DataFrame transformations,
``sources`` reads and writes tables and models, ``streaming`` keeps tables up to date, and ``plans``
combines them into ready-to-run jobs.
"""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle helpers by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
