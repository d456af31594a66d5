"""Operators that prepare training data for language models: extraction, filtering, deduplication and tokenization."""

import sys

from pyspark import cloudpickle

# Pickle task code by value, so this package does not have to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
