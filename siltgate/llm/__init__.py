"""Operators that turn a table of documents into training data for language models.

Every operator reads the ``doc_id`` and ``text`` columns and uses its own internal column names, so
extra input columns never cause collisions. Null text is treated as empty. Where document order
matters, null ids sort last.
"""

from pyspark import cloudpickle

import siltgate

# Pickle task functions by value so the library does not need to be installed on executors.
cloudpickle.register_pickle_by_value(siltgate)
