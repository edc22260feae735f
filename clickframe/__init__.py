"""Click prediction on Spark: profiling, cleaning, encoding, sampling, training, calibration and blending."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Serialize the Arrow helpers by value so executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
