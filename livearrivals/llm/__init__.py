"""Operators that prepare text, page and vector collections for language-model training.

Each module holds one operator with its own general interface, and a job of
(spark, tables_dir) that applies it to a whole table with production
parameters. Nothing outside this subpackage imports it.
"""

import sys

from pyspark import cloudpickle

# Functions that run in Python workers travel with the job, so executors need
# no installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
