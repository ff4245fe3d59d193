"""Operators that prepare a text corpus for training language models.

Unless documented otherwise, each operator takes a DataFrame of documents with an integer
``doc_id`` and a string ``text``, and follows these rules:

- All columns are nullable, and null text is treated as an empty string.
- IDs need not be unique. Duplicate rows each get the same result.
- Other columns pass through unchanged, whatever their names, except that an output column
  overwrites an input column of the same name.
- Empty input produces an empty result with the usual schema.
- Documents are processed whole. Task memory scales with the longest text, not the partition size.
- Ties are broken by ID and content, so results don't depend on row order or partitioning.

Intermediate results are checkpointed to ``spark.checkpoint.dir``, so losing an executor only
requires rerunning its active tasks.
"""

import sys

from pyspark import cloudpickle

# Pickle this package's NumPy functions by value so it doesn't need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
