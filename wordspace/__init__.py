"""wordspace: word-embedding analytics as Spark DataFrame jobs.

The package turns wiki dumps and crawled pages into token corpora, trains
skip-gram word vectors, answers whole tables of nearest-word and analogy
requests by cosine similarity, and lays the vocabulary out on a 2-D map with
a distributed t-SNE.  Every public function takes and returns DataFrames (or
a SparkSession and a folder of tables) so Catalyst plans the work.
"""

__all__ = ["session"]

import sys as _sys

from pyspark import cloudpickle as _cloudpickle

# Functions that run in Python workers (pandas cell functions, stream
# handlers) are shipped by value, so executors need not have this package
# installed.
_cloudpickle.register_pickle_by_value(_sys.modules[__name__])
