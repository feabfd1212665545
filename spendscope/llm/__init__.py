"""Operators that prepare text for language-model training.

Nothing else in the library imports this subpackage. Unless documented otherwise, a documents table
has an integer ``doc_id`` column and a ``text`` column, and null text is treated as empty.
"""

import sys

from pyspark import cloudpickle

# Pickle this subpackage by value so it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
