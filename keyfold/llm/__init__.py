"""Prepare text corpora for language-model training: extract, filter, deduplicate, mix and shard.

Nothing else in keyfold depends on this subpackage.
"""

import sys

from pyspark import cloudpickle

# Pickle task functions by value, so executors need numpy, pyarrow and xxhash installed, but not keyfold.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
