"""Complex-type literals for passing model parameters to Spark."""

import json

from pyspark.sql import Column
from pyspark.sql import functions as F


def complex_literal(value: list | dict, data_type: str) -> Column:
    """Convert a nested list or dict to a literal of `data_type`.

    `lit` makes one JVM call per element. Serializing to JSON sends the whole value in a single
    call, and the optimizer parses it only once.
    """
    return F.from_json(F.lit(json.dumps(value)), data_type)
