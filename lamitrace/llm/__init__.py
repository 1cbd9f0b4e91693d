"""Preparing text corpora for language-model training: archives, cleaning, de-duplication, scoring and mixing."""

import sys

from pyspark import cloudpickle

# Tasks carry this package's functions with them, so executors need not have it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
