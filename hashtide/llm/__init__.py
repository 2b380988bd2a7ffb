"""Operators that prepare text corpora for training language models.

Each module holds one operator as ``DataFrame -> DataFrame`` functions;
``queries`` applies them to the tables of a corpus folder. Functions that run
in Python workers are shipped by value, so executors need no install of
this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
