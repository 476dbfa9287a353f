"""Quayside: ELT and data-quality jobs on PySpark.

Ingests files, REST responses and change feeds into Parquet tables, validates them against rules
stored in tables, and reports on the results.
"""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle the few executor-side Python functions by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
