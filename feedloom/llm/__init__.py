"""Prepare text corpora for training language models: extract, filter, deduplicate, score, mix and tokenize.

Nothing else in feedloom depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
