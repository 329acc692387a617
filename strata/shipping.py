"""Makes Python code that runs inside Spark tasks independent of the workers' import path.

Functions handed to ``mapInPandas``/``applyInPandas`` are normally pickled by reference,
so every worker would need this package installed.  Registering the package for
pickling by value ships the code with the task instead.
"""

from __future__ import annotations

import sys

from pyspark import cloudpickle

_shipped: set[str] = set()


def ship(package: str) -> None:
    """Pickle functions of ``package`` (a top-level package name) by value from now on."""
    if package in _shipped or package not in sys.modules:
        return
    cloudpickle.register_pickle_by_value(sys.modules[package])
    _shipped.add(package)
