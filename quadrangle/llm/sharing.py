"""Broadcast models to executors that do not have this package installed."""

import pickle
from typing import TypeVar

from pyspark import Broadcast, cloudpickle
from pyspark.sql import SparkSession

Value = TypeVar("Value")


def broadcast(spark: SparkSession, value: Value) -> Broadcast[Value]:
    """Broadcast ``value`` together with its class definitions, using cloudpickle.

    A plain Spark broadcast pickles classes by name only and does not ship their code.
    """
    return spark.sparkContext.broadcast(_CloudpickleWrapper(value))


class _CloudpickleWrapper:
    def __init__(self, value: object) -> None:
        self._value = value

    def __reduce__(self) -> tuple:
        return pickle.loads, (cloudpickle.dumps(self._value),)
