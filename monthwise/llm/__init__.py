"""Preparing text corpora and embeddings for training language models.

Each module holds one operator with a general interface over DataFrames and a
job over the stored tables ``documents``, ``pages``, ``labels`` and
``embeddings``.  The Python steps run inside Spark tasks on Arrow batches.
They are shipped to the executors by value, so a cluster needs only the
third-party libraries there, not this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
