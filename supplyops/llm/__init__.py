"""Text corpus preprocessing for language model training. Nothing else in the library depends on this package.

Operators take a DataFrame of documents with an integer ``doc_id`` and a ``text`` column. They read no
other columns unless documented, so extra columns may have any name. Null text is treated as empty, text
is processed in full regardless of length, and empty input produces empty output.

Row-level operators return a result for every row, including duplicates and rows with null IDs.
Operators that compare documents first deduplicate the input with `documents.deduplicate_by_id`.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so its code ships with each task and executors don't need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
