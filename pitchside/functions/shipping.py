"""Make Python code that runs inside Spark tasks available to the workers.

Functions used in pandas UDFs and Arrow maps are pickled. By default a
module-level function is pickled by reference, which needs the package
installed on every executor; registering its module by value sends the code
with the task instead, so the jobs also run where only the driver has it.
"""

from __future__ import annotations

import sys


def ship_by_value(module_name: str) -> None:
    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules[module_name])
