"""Operators that prepare a text corpus for training language models.

Unless documented otherwise, they take DataFrames with ``doc_id`` (an integer) and ``text``, and ignore or
pass through all other columns regardless of name. Ready-made jobs are in :mod:`orderflow.llm.jobs`.
"""

import sys

from pyspark import cloudpickle

# Pickle task functions by value so this package does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
