"""Text corpus preparation for language models: archives, filtering, deduplication, mixing and token files.

Nothing else in playmix depends on this package. Each operator reads only the columns it specifies, so other columns
can have any name. Empty input produces an empty result.
"""

import sys

from pyspark import cloudpickle

# Pickle this package's functions by value so executors do not need playmix installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
