"""Operators that prepare a text corpus for training language models.

All operators handle edge cases as follows; each operator's docstring lists any additional rules.

- Null text is treated as an empty string, and long text is processed without truncation.
- Columns that an operator does not read never affect it, regardless of their names.
- Reports have one row per input row, including duplicates and rows with a null ID.
- Empty input produces an empty result with the usual schema.

Intermediate tables are written under ``spark.checkpoint.dir``, so losing an executor only requires
retrying the tasks it was running.
"""

import sys

from pyspark import cloudpickle

# Pickle task functions by value, so executors need NumPy and PyArrow but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
