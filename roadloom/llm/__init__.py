"""Text preprocessing for language model training: filtering, deduplication, formatting, search and mixing.

Nothing else in roadloom imports this package. Executors need numpy, pyarrow, xxhash and pyahocorasick. The package's
own code is pickled by value and shipped with each task, so it does not need to be installed on the executors.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
