"""Operators that turn crawled pages and documents into a corpus for training language models.

Nothing else in the library depends on this package. Its operators follow two conventions. Those
that add columns overwrite input columns of the same name and pass all others through. Empty input
produces an empty result with the normal output schema.
"""

import sys

from pyspark import cloudpickle

# Pickle this package's functions by value so executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
