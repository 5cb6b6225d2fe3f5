"""Sending one value of bounded size to all tasks."""

from __future__ import annotations

import pickle
from collections.abc import Callable

from pyspark import cloudpickle
from pyspark.sql import SparkSession


def shared(spark: SparkSession, value) -> Callable:
    """A function that returns ``value`` inside tasks; its classes travel with it, so executors need no package."""
    sent = spark.sparkContext.broadcast(cloudpickle.dumps(value))
    return lambda: pickle.loads(sent.value)
