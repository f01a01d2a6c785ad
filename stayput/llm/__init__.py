"""Operators that turn raw pages and documents into training data for language models.

All operators process text without truncation, return no rows for empty input, and ignore or pass through unrelated
columns regardless of their names. Each operator documents how it handles nulls, ties and duplicate rows.
"""

import sys

from pyspark import cloudpickle

# Pickle these modules' batch functions by value, so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
