"""Literal arrays and maps of any size, folded into one constant by Catalyst.

Building a literal from one ``lit`` per element makes an expression tree
as large as the data; parsing a JSON literal instead is constant-folded
into a single array or map value at optimisation time.
"""

from __future__ import annotations

import json

from pyspark.sql import Column
from pyspark.sql import functions as F


def int_array(values: list[int]) -> Column:
    """A constant ARRAY<INT>."""
    return F.from_json(F.lit(json.dumps([int(v) for v in values])), "array<int>")


def long_array(values: list[int]) -> Column:
    """A constant ARRAY<BIGINT>."""
    return F.from_json(F.lit(json.dumps([int(v) for v in values])), "array<bigint>")


def int_string_map(keys: list[int], values: list[str | None]) -> Column:
    """A constant MAP<INT, STRING>; keys must be distinct and not null."""
    return F.map_from_arrays(int_array(keys),
                             F.from_json(F.lit(json.dumps(list(values))), "array<string>"))
