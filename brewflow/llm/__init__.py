"""Operators that prepare text corpora for training language models.

Each module holds one operator that takes and returns DataFrames; ``jobs``
applies them to a folder of tables.
"""

import sys

from pyspark import cloudpickle

# Functions that run inside Python workers travel with the job, so executors
# need not have this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
