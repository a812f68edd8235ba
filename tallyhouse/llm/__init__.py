"""Operators that turn a text corpus into training data for language models.

Documents are rows with a bigint `doc_id` and a string `text`. When an operator returns its input
columns, added columns overwrite any with the same name and all others pass through unchanged. Nothing
outside this package depends on it.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so it is shipped with tasks and executors don't need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
