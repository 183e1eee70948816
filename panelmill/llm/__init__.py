"""Operators that turn a corpus of documents into training data for language models.

Every operator takes a DataFrame with an integer ``doc_id`` and a ``text`` column, and follows these conventions:

- Null text is treated as an empty string, and input text is never truncated.
- A document is identified by the combination of its ID and text. Null IDs are valid and sort last.
- Reports contain only their own columns. Operators that return documents preserve all other input columns, regardless
  of name, except for their documented output columns.
- Empty input produces an empty result with the usual schema.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value, so executors need the third-party libraries but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
