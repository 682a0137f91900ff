"""Text corpus preprocessing for language model training.

Each operator takes and returns DataFrames; `queries` applies them to the tables in a data folder.
Nothing else in the library imports this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
