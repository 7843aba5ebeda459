"""Text corpus preprocessing for language model training.

A *documents* table has an integer `doc_id` and a `text` column. Operators ignore other columns or
pass them through. A column added by an operator overwrites any existing column of the same name.
"""

import sys

from pyspark import cloudpickle

# Pickle task functions by value so that executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
