"""Operators that prepare a text corpus for language model training.

Unless documented otherwise, operators return one row per input row, including duplicate rows and
rows with null or duplicate ids. Other columns pass through unless overwritten by an output column
of the same name. Null text is treated as empty, and empty input produces empty output.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
