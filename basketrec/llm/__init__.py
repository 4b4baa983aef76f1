"""Text corpus preparation for LLM training: filtering, deduplication, mixing, tokenization, archiving and search."""

import sys

from pyspark import cloudpickle

# Pickle this package by value into task closures, so executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
