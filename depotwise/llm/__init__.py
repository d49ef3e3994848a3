"""Text preprocessing for LLM training: filtering, deduplication, mixing and sharding.

Document operators read the ``doc_id`` and ``text`` columns. Operators that add columns preserve
all other columns and overwrite any input column with the same name.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
