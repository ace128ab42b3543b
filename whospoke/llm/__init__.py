"""Training-data operators over document, page and conversation tables."""

import sys

from pyspark import cloudpickle

# Functions travel to the executors with their code, so nothing has to be installed there.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
