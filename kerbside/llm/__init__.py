"""Operators that prepare text corpora for training language models.

Nothing else in the library depends on this package. Its task code is pickled by value, so
executors need only NumPy, PyArrow and, for packing, ``tokenizers``.

Unless an operator documents otherwise, null text is treated as an empty string, empty input
produces an empty result, and output columns overwrite input columns of the same name.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
