"""Operators that turn a text corpus into training data for language models.

Unless documented otherwise, an operator takes documents with `doc_id` and `text`, preserves other columns and adds
its own, overwriting any with the same name. Null text is treated as empty, and empty input produces empty output.
"""

import sys

from pyspark import cloudpickle

from adoptgauge import errors

# Pickle task code by value so executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
cloudpickle.register_pickle_by_value(errors)
