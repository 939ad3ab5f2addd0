"""Reuse Column expressions across queries of one Spark application.

A ``Column`` is an unresolved expression tree that any DataFrame can use, but
building a large one costs many calls into the JVM. Builders that depend only on
their arguments are cached per application, so each is built once per session.
"""

from __future__ import annotations

import functools

from pyspark import SparkContext

_CACHE: dict = {}


def per_application(fn):
    """Cache ``fn(*args)`` per running Spark application; arguments must be hashable."""

    @functools.wraps(fn)
    def wrapper(*args):
        sc = SparkContext._active_spark_context
        app = sc.applicationId if sc is not None else None
        key = (fn.__module__, fn.__qualname__, app, args)
        if key not in _CACHE:
            _CACHE[key] = fn(*args)
        return _CACHE[key]

    return wrapper
