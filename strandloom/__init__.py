"""Spark jobs for cohort-scale processing of bacterial sequencing data, from run metadata to polished assemblies."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle task code by value so that executors need NumPy and PyArrow but do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
