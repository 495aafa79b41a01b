"""Operators that prepare web text for training language models.

Each module holds one operator with its own interface; ``jobs`` applies them
to a whole ``documents`` or ``embeddings`` table. Nothing outside this package
imports it.
"""

import sys

from pyspark import cloudpickle

# Python workers get this package's functions with the job, so it need not be installed on them.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
