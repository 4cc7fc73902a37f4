"""streamkit: composable PySpark operators and jobs for raw event feeds.

Python functions of this package that run on executors (pandas UDFs, grouped
and stateful functions, the polling data source) are pickled by value, so
executors need not have the package installed or on their path.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
