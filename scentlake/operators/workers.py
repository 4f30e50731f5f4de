"""Ship the Python helpers used inside tasks to the executors."""

import sys

from pyspark import cloudpickle


def register_module_by_value(module_name: str) -> None:
    """Pickle the module's functions by value, so it does not need to be installed on the executors."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
