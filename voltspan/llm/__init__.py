"""Preparing text corpora for language-model training: selection, de-duplication, privacy, scoring.

Functions that run in Python workers are sent there by value, so the workers
need numpy and pyarrow but not this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
