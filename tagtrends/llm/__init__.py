"""Operators that prepare text corpora for training language models.

Mixing, tokenizing, licence and toxicity screening, fingerprints, exact and
near duplicates, URL rules and compact token files.  ``jobs`` applies them to
the tables ``documents``, ``pages`` and ``labels`` of a folder.

Functions that run inside Python workers are sent by value, so executors need
numpy, pyarrow and the tokenizers library but not this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
