"""Text preprocessing for language model training: filtering, deduplication and tokenization.

Operators take and return DataFrames. A document table has ``doc_id`` and ``text`` columns. Unless
documented otherwise, all operators handle edge cases the same way:

* Null text is treated as an empty string, and invalid UTF-8 bytes are decoded as U+FFFD.
* Text is never truncated, regardless of length.
* ``doc_id`` may be null or duplicated. Each input row is a separate document with its own result.
* Other columns pass through unchanged, regardless of name or value, unless they share a name with
  one of the operator's output columns, in which case they are overwritten.
* Empty input produces an empty result with the usual schema.
"""

import sys

from pyspark import cloudpickle

# Pickle the few functions that tasks run by value, so executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
