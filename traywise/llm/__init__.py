"""Operators that prepare text corpora for language-model training.

Each module holds one operator as DataFrame-to-DataFrame functions; the
functions in :mod:`traywise.llm.queries` apply them to the ``documents`` table.
"""

import sys

from pyspark import cloudpickle

# Task functions are sent with the job itself, so executors need no installed copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
