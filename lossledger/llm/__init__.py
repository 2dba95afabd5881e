"""Operators that prepare a text corpus for training language models.

Documents are rows with an integer ``doc_id`` and a ``text`` column. Operators that add columns
overwrite existing columns of the same name and preserve the rest. :mod:`lossledger.llm.jobs` runs
the operators on stored tables.
"""

import sys

from pyspark import cloudpickle

# Pickle helpers by value so that this package does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
