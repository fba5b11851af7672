"""Text corpus preprocessing for language model training.

Nothing else in the library depends on this subpackage. See `README.md` in this directory for the
operators, and the `documents` module for their shared handling of nulls and duplicates.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so executors need only the third-party dependencies, not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
