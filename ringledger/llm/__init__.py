"""Text corpus preparation for language-model training: cleaning, scoring, formatting and packing.

Unless an operator states otherwise, each input row is one document, even if its ``doc_id`` is null
or duplicated, and a null ``text`` is treated as an empty string. Other columns never affect the
result, regardless of their names.
"""

import sys

from pyspark import cloudpickle

# Pickle task functions by value so the package does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
