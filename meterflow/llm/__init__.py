"""Operators that turn a table of documents into training data for language models.

A document table has ``doc_id`` (bigint) and ``text`` columns. Unless an operator says otherwise,
null text is treated as empty, text is never truncated, extra columns are ignored regardless of
name, duplicate input rows produce duplicate output, and empty input produces no rows.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not have to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
