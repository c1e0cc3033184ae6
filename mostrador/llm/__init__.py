"""Preparing text and embeddings for model training.

Functions that run inside Spark's Python workers travel with the job, so
executors need NumPy, PyArrow and ``tokenizers`` but not this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
