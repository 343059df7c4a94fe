"""Operators that turn a raw text corpus into training data for language models.

Each operator takes DataFrames of documents with the columns `doc_id` and `text`. `stallbook.llm.jobs` applies them to a
directory of tables. Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Serialize this package's code with each task, so it doesn't need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
