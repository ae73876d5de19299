"""Text helpers used by several operators."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def dependency_list(text: Column) -> Column:
    """Dependency names from CSV text or JSON-array text, trimmed, empties dropped.

    ``'zod, axios'`` and ``'["zod", "axios"]'`` both give ``['zod', 'axios']``;
    null or unparseable text gives an empty array.
    """
    trimmed = F.trim(text)
    as_json = F.from_json(trimmed, "array<string>")
    parts = F.when(trimmed.startswith("["), as_json).otherwise(F.split(trimmed, ","))
    cleaned = F.filter(F.transform(F.coalesce(parts, F.array().cast("array<string>")), lambda x: F.trim(x)),
                       lambda x: x.isNotNull() & (F.length(x) > 0))
    return cleaned


def or_unknown(col: Column) -> Column:
    """Null read as the literal name 'unknown'."""
    return F.coalesce(col, F.lit("unknown"))


def file_name(path: Column) -> Column:
    """Text after the last '/' of a path (the whole text when there is none)."""
    return F.element_at(F.split(path, "/"), -1)


def hms_unpadded(seconds: Column) -> Column:
    """'H:M:S' without zero padding."""
    s = seconds.cast("long")
    return F.format_string("%d:%d:%d", F.floor(s / 3600), F.floor((s % 3600) / 60), s % 60)
