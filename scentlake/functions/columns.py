"""Helpers for escaped column references, map lookups and collection literals."""

import json

from pyspark.sql import Column
from pyspark.sql import functions as F


def column_named(name: str) -> Column:
    """Reference a column by its exact name, even if it contains dots or backticks."""
    return F.col("`" + name.replace("`", "``") + "`")


def lookup(mapping: dict, key: Column) -> Column:
    """Look up `key` in a small constant dictionary, returning null if it is missing."""
    return F.try_element_at(
        F.create_map(*(F.lit(item) for pair in mapping.items() for item in pair)), key
    )


def constant(value: list | dict, data_type: str) -> Column:
    """Build a single typed literal from a list or dictionary, avoiding one expression per item."""
    return F.from_json(F.lit(json.dumps(value)), data_type)
