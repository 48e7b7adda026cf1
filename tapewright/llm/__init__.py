"""Operators that turn a raw text corpus into training data for language models.

All operators take a table with an integer `doc_id` and a `text` column, and follow these rules:

- Null text is treated as an empty string. Input text is never truncated.
- Rows with a null `doc_id` are dropped.
- Rows with the same `doc_id` are treated as copies of one row. A document never counts as a
  duplicate of itself; each operator documents whether repeated rows repeat in its output.
- Extra columns are never read, so they may have any name.
- Empty input produces an empty result with the usual schema.

Intermediate tables are written under `spark.checkpoint.dir`, and all randomness is derived from
hashes of the data, so retried tasks produce the same rows.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
