"""Operators that turn crawled pages and documents into training data for language models.

Nothing else in the library imports this package. Its executor-side code is pickled by value, so
executors need NumPy, PyArrow, `regex` and the tokenizer in use, but not the library itself.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
