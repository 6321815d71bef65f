"""Text corpus preprocessing for language-model training.

The operators take a DataFrame with ``doc_id`` and ``text``, and read no other column unless
documented. Extra columns are ignored regardless of name. Null text is treated as an empty string,
text is never truncated, and empty input produces empty output.

Nothing else in the library depends on this subpackage.
"""

import sys

from pyspark import cloudpickle

# Pickle task functions and their helpers by value, so executors don't need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
