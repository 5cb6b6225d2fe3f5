"""Jobs that prepare large text collections for training language models.

Each module holds one operator over documents or pages, with its own general
interface; ``jobs`` applies them to whole tables of a folder.
"""

import sys

from pyspark import cloudpickle

# Functions of this package travel with each task by value, so executors need
# numpy and pyarrow but not the package itself.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
