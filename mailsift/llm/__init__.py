"""Preparation of text corpora for language-model training, one operator per module.

Every operator takes and returns DataFrames. Functions that run inside tasks
travel to the executors with the job, so a cluster needs the Python packages
they use (numpy, pyarrow, xxhash, ...) but no installed copy of this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
