"""Predicates for double columns. Spark orders NaN above every number, so a plain `> 0` check is true for NaN."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_finite(col_name: str) -> Column:
    return F.abs(col_name) < math.inf


def is_finite_positive(col_name: str) -> Column:
    value = F.col(col_name)
    return (value > 0) & (value < math.inf)
