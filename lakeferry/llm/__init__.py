"""Text corpus preprocessing for language model training.

The operators take a table of documents with the columns ``doc_id`` and ``text``. Unless documented
otherwise, they all follow these rules:

* Each input row produces one output row, even if it has a null id or is a duplicate. Rows with the
  same id but different text are evaluated independently.
* Null text is treated as empty, and long text is never truncated.
* Empty input produces an empty result with the usual schema.
* Other columns pass through unchanged, unless an output column of the same name overwrites them.
"""

import sys

from pyspark import cloudpickle

# Pickle functions by value so this package does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
