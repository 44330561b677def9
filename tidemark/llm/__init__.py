"""Operators that prepare text for training language models.

Functions of this package that run in tasks are sent to the executors with the
job, so executors need numpy, pandas and pyarrow, but not this library.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
