"""Text preprocessing for LLM training: scanning, scoring, deduplication and tokenization.

Operators take a DataFrame of documents with an integer ``doc_id`` and a ``text`` column. Other
columns are not read and may have any name; operators that return documents preserve them.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
