"""Operators that turn a corpus of documents into training data for language models.

A documents table has an integer ``doc_id`` column and a ``text`` column. Unless documented otherwise:

- an operator preserves all input rows and columns and adds its documented result columns;
- a result column replaces an input column of the same name, and no other column names are reserved;
- null text is treated as an empty string, and text is never truncated;
- duplicate rows get identical results, and empty input produces an empty result with the usual schema;
- a word is a sequence of characters other than space and U+0009 to U+000D.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors don't need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
