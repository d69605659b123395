"""Complex-type literals, and helpers to avoid rebuilding or re-evaluating expressions."""

from __future__ import annotations

import json
from collections.abc import Callable
from functools import lru_cache, wraps

from pyspark import SparkContext
from pyspark.sql import Column
from pyspark.sql import functions as F


def complex_literal(value: object, data_type: str) -> Column:
    """Build a constant-folded column from dicts and lists that ``lit`` does not support."""
    return F.from_json(F.lit(json.dumps(value)), data_type)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once however often ``body`` references it."""
    return F.transform(F.array(value), body)[0]


def built_once[T](build: Callable[..., T]) -> Callable[..., T]:
    """Memoize an expression builder per SparkContext; large expressions take many JVM calls."""
    cached_build = lru_cache(lambda _context, *args: build(*args))
    return wraps(build)(lambda *args: cached_build(SparkContext.getOrCreate(), *args))
