"""Type inference implemented as an aggregation, so that it considers every value in a column.

Each value is mapped to a bitmask of its compatible types. A column's type is the narrowest in
the bitwise AND of these masks, which supports map-side partial aggregation like a sum.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import bit_and, coalesce, lit, when
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    TimestampNTZType,
)

from tablegate.functions.values import parse_value

# The candidate types, narrowest first.
INFERRED_TYPES: dict[str, DataType] = {
    "int": IntegerType(),
    "bigint": LongType(),
    "double": DoubleType(),
    "date": DateType(),
    "timestamp": TimestampNTZType(),
    "boolean": BooleanType(),
    "string": StringType(),
}
_WIDER_TYPES = {"int": ("bigint", "double"), "bigint": ("double",)}
_TYPE_BITS = {name: 1 << position for position, name in enumerate(INFERRED_TYPES)}


def compatible_types(text: Column) -> Column:
    """Return a bitmask of the types compatible with a string. Null is compatible with any type and returns null."""
    candidate_masks = (
        when(parse_value(text, data_type).isNotNull(), _widened_type_mask(name))
        for name, data_type in INFERRED_TYPES.items()
    )
    return coalesce(*candidate_masks)


def infer_common_type(type_mask: Column) -> Column:
    """Aggregate ``compatible_types`` masks to the name of the narrowest common type, falling back to 'string'."""
    common_mask = bit_and(type_mask)
    return coalesce(
        *(
            when(common_mask.bitwiseAND(bit) != 0, name)
            for name, bit in _TYPE_BITS.items()
        ),
        lit("string"),
    )


def _widened_type_mask(name: str) -> int:
    return sum(
        _TYPE_BITS[type_name] for type_name in (name, *_WIDER_TYPES.get(name, ()))
    )
