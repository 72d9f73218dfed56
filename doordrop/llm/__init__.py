"""Operators that turn a raw text corpus into training data for language models.

Each module implements one DataFrame operator, and :mod:`doordrop.llm.jobs` applies them to a data directory.
Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Serialize task code by value so the library doesn't need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
