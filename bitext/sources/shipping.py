"""Make the library's code available to Python workers.

On a cluster the package is normally installed on every node. When it is
used from a source checkout instead, functions that run inside UDFs are
pickled by value, so workers need no copy of the source tree.
"""

from __future__ import annotations

import importlib.metadata
import sys
import types
from collections.abc import Callable, Hashable

from pyspark import cloudpickle

_DONE: set[str] = set()


def ship_by_value(*module_names: str) -> None:
    """Pickle the named packages by value unless they are installed."""
    for name in module_names:
        if name in _DONE or name not in sys.modules:
            continue
        try:
            importlib.metadata.distribution(name)
            installed = True
        except importlib.metadata.PackageNotFoundError:
            installed = False
        if not installed:
            cloudpickle.register_pickle_by_value(sys.modules[name])
        _DONE.add(name)


def worker_state(key: Hashable, make: Callable[[], object]) -> object:
    """The value ``make()`` gave for ``key`` in this Python worker process.

    Functions pickled by value bring fresh module globals with every task, so
    a plain module-level cache starts empty each time. This store hangs on
    the interpreter and lives as long as the worker. Keys must name the
    content (a digest, a path), never an object's address.
    """
    store = sys.modules.setdefault("_bitext_worker_state", types.ModuleType("_bitext_worker_state")).__dict__
    if key not in store:
        store[key] = make()
    return store[key]
