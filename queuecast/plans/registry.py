"""Fitted state saved once for its inputs, settings and feature definitions, and reused.

A saved fit is found by a fingerprint of what it came from: size and
modification time of the input files, the settings, and the source text of the
modules that define the features.  Changed data, settings or definitions
therefore lead to a new fit.  Fits are published as whole folders, so when two
processes fit the same thing, both go on with the one that was complete first.
"""

from __future__ import annotations

import hashlib
import pkgutil
from collections.abc import Callable
from functools import cache

from pyspark.sql import SparkSession

from queuecast.session import checkpoint_root
from queuecast.storage import _fs, exists, publish

#: Modules whose text decides what a feature means.
DEFINITIONS = ("config", "functions/calendar", "functions/text", "sources/common", "sources/readings", "sources/weather", "operators/peers",
               "operators/joins", "operators/encode", "operators/impute", "operators/medians", "operators/panel", "plans/features")


@cache
def definitions_version() -> str:
    text = b"".join(pkgutil.get_data("queuecast", f"{name}.py") or b"" for name in DEFINITIONS)
    return hashlib.sha1(text).hexdigest()


def path_signature(spark: SparkSession, path: str) -> str:
    """Size, file count and modification time of a file or folder."""
    p, fs = _fs(spark, path)
    if not fs.exists(p):
        return f"{path}:missing"
    summary = fs.getContentSummary(p)
    status = fs.getFileStatus(p)
    return f"{path}:{summary.getLength()}:{summary.getFileCount()}:{status.getModificationTime()}"


def fingerprint(spark: SparkSession, inputs: list[str], settings: str) -> str:
    text = "|".join([path_signature(spark, p) for p in inputs] + [settings, definitions_version()])
    return hashlib.sha1(text.encode("utf-8")).hexdigest()[:20]


def saved_path(spark: SparkSession, kind: str, inputs: list[str], settings: str) -> str:
    return f"{checkpoint_root(spark)}/models/{kind}-{fingerprint(spark, inputs, settings)}"


def fit_or_load(spark: SparkSession, kind: str, inputs: list[str], settings: str,
                fit: Callable[[], object], save: Callable[[object, str], None],
                load: Callable[[str], object]) -> tuple[object, str]:
    """Load the saved fit for these inputs and settings, or fit and publish it."""
    path = saved_path(spark, kind, inputs, settings)
    if exists(spark, path):
        return load(path), path
    model = fit()
    mine = publish(spark, path, lambda aside: save(model, aside))
    return (model if mine else load(path)), path
