"""Literals too large to build with one expression per element."""

from __future__ import annotations

import json
import math

import numpy as np
from numpy.typing import ArrayLike
from pyspark.sql import Column
from pyspark.sql.functions import array, lit, split


def number_array(values: ArrayLike, element_type: str = "double") -> Column:
    """Build an array literal, mapping NaN to null. Spark parses it once, during query planning."""
    numbers = [
        None if math.isnan(value) else value for value in np.asarray(values).tolist()
    ]
    items = split(lit(json.dumps(numbers)[1:-1]), ", ") if numbers else array()
    return items.try_cast(f"array<{element_type}>")
