"""Operators that turn raw documents and web pages into training data for language models.

Functions that run on executors are pickled by value, so the workers need numpy, pyarrow, xxhash,
pyahocorasick and tokenizers installed, but not this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
