"""Operators for preparing LLM training data. The rest of the library does not depend on them.

Each module implements one DataFrame operator; `queries` applies them to a directory of tables.
"""

import sys

from pyspark import cloudpickle

# Pickle task functions by value so this package does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
