"""Operators that prepare text corpora for language-model training.

Each module holds one operator: sharding, language identification, quality and
toxicity scoring, benchmark decontamination, repeated-passage removal, source
mixing, and near-duplicate detection for texts and embeddings. ``queries``
applies each to the tables of one corpus folder.
"""

import sys

from pyspark import cloudpickle

# Functions that run in Python workers travel with their tasks, so executors need no copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
