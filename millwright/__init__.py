"""millwright: factory event analytics on Spark.

Ingests machine, work-order, material, operator and schedule events into
history tables, derives each plant's current state, learns cycle times and
breakdown risk, debounces disruptions and reassigns open orders to machines at
minimum weighted tardiness, for many plants at once.

Every operator is a function from DataFrames to a DataFrame; the modules under
``plans`` compose them into jobs that read a folder of history tables.
"""

__all__ = ["operators", "sources", "functions", "plans", "streaming"]

import sys as _sys

from pyspark import cloudpickle as _cloudpickle

# Ship this package's code with every Python task, so executors need no installed copy.
_cloudpickle.register_pickle_by_value(_sys.modules[__name__])
