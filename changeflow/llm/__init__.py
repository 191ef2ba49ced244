"""Operators that prepare text, pages and embeddings as training data. See this package's README.md for an overview.

Nothing else in the library imports this package. Its task functions are pickled by value, so
executors need its third-party dependencies but do not need the package itself installed.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
