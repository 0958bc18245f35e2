"""Operators that turn raw pages and documents into training data for language models.

Nothing else in the library depends on this package. Its operators follow these conventions:

- They read only the specified columns, so other columns may have any name.
- Null text is treated as empty, and null ids sort last.
- A "per document" result has one row per input row, even with duplicate ids or duplicate rows.
- Empty input produces an empty result with the usual schema.
- Intermediate results are stored in ``spark.checkpoint.dir``, and all randomness comes from keyed
  hashes, so a task retried on another executor produces the same rows.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
