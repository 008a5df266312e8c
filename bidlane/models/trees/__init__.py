"""Tree learners not available in MLlib: gradient boosting with L1/L2 regularisation, and decision trees of any depth.

Both bin their features once and choose splits from histograms that Spark aggregates over blocks of rows. Rows within
a single block need no shuffle, so one task grows their subtree without a job per level (Panda, Herbach, Basu and
Bayardo, "PLANET: massively parallel learning of tree ensembles with MapReduce", 2009). The histogram sums are exact,
so block size affects the execution plan but never the model.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value, so executors need NumPy and PyArrow but do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
