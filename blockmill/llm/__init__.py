"""Operators that prepare a text corpus for training a language model.

Unless documented otherwise, null text is treated as empty, empty input produces empty output, and
duplicate rows get identical results. Operators that add columns overwrite existing columns of the
same name and preserve the rest. Nothing else in the library imports this package.
"""

import sys

from pyspark import cloudpickle

# Serialise task code with each job so executors don't need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
