"""Text preprocessing for LLM training: filter, deduplicate, decontaminate, format and pack.

Operators take and return DataFrames. See ``documents`` for input requirements and edge case
handling; ``queries`` applies each operator to a directory of Parquet tables.
"""

import sys

from pyspark import cloudpickle

# Serialize this package's code with each task so that executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
