"""Text corpus preprocessing for language model training. Nothing else in the library depends on this subpackage.

Operators read only their documented columns, such as `doc_id` and `text`, and ignore all others regardless of
name. Empty input produces an empty result with the usual schema.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors only need its third-party dependencies installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
