"""Operators that prepare a text corpus for training language models. The rest of the library does not depend on them.

Unless documented otherwise, an operator returns one row per input row, so duplicates are preserved and empty input
gives empty output. Null text is treated as an empty string, and texts are never truncated. Other columns pass through
unchanged, except that an output column overwrites any input column of the same name.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value, so executors need numpy and Arrow but do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
