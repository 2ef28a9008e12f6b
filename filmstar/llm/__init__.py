"""Text corpus preprocessing for language model training.

Functions that run on executors are pickled by value, so executors need NumPy, PyArrow, ``xxhash``
and ``tokenizers`` but do not need this package installed.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
