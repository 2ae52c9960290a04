"""Text corpus preprocessing for language model training.

The operators take *documents*: a DataFrame with a BIGINT ``doc_id`` and a ``text`` column. They
read no other columns unless documented, and those that return documents pass all other columns
through unchanged, regardless of name. Texts are always processed in full. Each text is a single
value and must fit in a task's memory, but steps that need many bytes per character run in blocks.
Nothing else in the library imports this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
