"""Sources: the star tables as Parquet, and delivered CSV lines."""

from tillroll.sources.star import StarTables, conform, read_landing, read_star, read_table

__all__ = ["StarTables", "conform", "read_landing", "read_star", "read_table"]
