"""Relational building blocks shared by the analyses."""

from tillroll.operators.joins import dimension_keys, fits_broadcast, join_dimension
from tillroll.operators.partitions import in_parts, spread

__all__ = ["dimension_keys", "fits_broadcast", "in_parts", "join_dimension", "spread"]
