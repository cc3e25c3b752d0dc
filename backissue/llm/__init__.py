"""Operators that prepare a text corpus for training language models.

Text operators read the columns ``doc_id`` (an integer) and ``text`` and ignore all others. Nothing
else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle task functions by value so that the package need not be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
