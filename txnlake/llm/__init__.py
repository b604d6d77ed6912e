"""Operators that prepare text corpora for language model training.

All operators follow these conventions:

* An operator reads only the columns named in its parameters. Other columns may have any name and
  pass through unchanged when input rows are returned.
* Empty input produces an empty result. Texts are processed whole regardless of length, so a task's
  memory use scales with its longest text rather than its row count.
* A word is a sequence of characters other than space and U+0009 to U+000D.
* Intermediate tables are written to the shared ``spark.checkpoint.dir`` directory, and no task
  depends on input row order, so losing an executor adds runtime but does not affect results.
"""

import sys

from pyspark import cloudpickle

# Pickle task functions by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
