"""Operators and jobs that prepare text corpora for training language models."""

import sys

from pyspark import cloudpickle

# Tasks receive the functions of this package with the job, so executors need no installed copy.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
