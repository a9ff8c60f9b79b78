"""Helpers for the few steps that run Python on executors."""

from __future__ import annotations

import sys


def portable(fn):
    """Ship ``fn`` to Python workers by value rather than by module reference.

    Executors then need pandas and pyarrow, but not this package installed.
    """
    from pyspark import cloudpickle

    module = sys.modules.get(getattr(fn, "__module__", "") or "")
    if module is not None and module.__name__ != "__main__":
        cloudpickle.register_pickle_by_value(module)
    return fn
