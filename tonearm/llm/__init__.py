"""Text preprocessing for language models: extraction, filtering, deduplication and tokenization.

Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package and its submodules by value, so executors don't need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
