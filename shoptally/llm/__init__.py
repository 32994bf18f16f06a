"""Operators that prepare a text corpus for training language models.

Operators take `documents` with a bigint `doc_id` and a string `text`. Unless documented otherwise:

- null text is treated as empty, and malformed UTF-8 is decoded as U+FFFD;
- each row is a separate document with its own result, even if its id is null or duplicated;
- other columns are ignored regardless of name, and filters pass them through unchanged;
- empty input produces empty output;
- each text is processed whole, and only needs to fit in a single task's memory.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
