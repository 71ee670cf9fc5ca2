"""Operators that turn a raw text corpus into training data for language models.

A corpus is a DataFrame with an integer ``doc_id`` and a string ``text``. All operators process texts without
truncation, treat null text as empty, and return the same result for each duplicate row. Operators that add columns
overwrite input columns of the same name; the others ignore columns they do not need. Empty input produces an empty
result with the usual schema.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
