"""Operations that prepare text collections for training language models.

Functions of this package that run inside Spark's tasks travel with the job, so executors need the
libraries it uses but not the package itself.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
