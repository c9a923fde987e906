"""Operators that prepare a text corpus for LLM training. The rest of the library does not depend on them."""

import sys

from pyspark import cloudpickle

# Serialize task code by value with each job, so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
