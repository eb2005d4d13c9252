"""Column shaping: typed coercion of text, positional unpacking, and text
rendering of rows for line-oriented sinks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions.text import is_blank

# Target types text can be coerced to; any other type name passes through.
COERCIBLE = {"string": "string", "varchar": "string", "int": "int", "long": "bigint", "bigint": "bigint",
             "double": "double", "boolean": "boolean"}


def coerce(col: Column, type_name: str) -> Column:
    """Text to ``type_name``: strings unchanged; for other types a blank value
    is null and text that does not convert is null; a boolean is true only
    for 'true' in any case. Unknown type names leave the value unchanged."""
    target = COERCIBLE.get(type_name.lower())
    if target is None or target == "string":
        return col
    text = col.cast("string")
    if target == "boolean":
        return F.when(is_blank(text), F.lit(None).cast("boolean")).otherwise(F.lower(text) == "true")
    return F.when(is_blank(text), F.lit(None).cast(target)).otherwise(F.trim(text).try_cast(target))


def coerce_columns(df: DataFrame, types: dict[str, str]) -> DataFrame:
    """``coerce`` applied to each named column."""
    return df.withColumns({name: coerce(F.col(name), t) for name, t in types.items()})


def unpack(col: Column, names: Sequence[str]) -> list[Column]:
    """Positions 1..n of an array (or fields of a struct) as named columns;
    a missing position is null."""
    return [F.try_element_at(col, F.lit(i + 1)).alias(name) for i, name in enumerate(names)]


def render(template: str, *cols: Column, null_text: str = "null") -> Column:
    """A ``printf``-style line from columns, each rendered as text with nulls
    written as ``null_text``."""
    return F.format_string(template, *[F.coalesce(c.cast("string"), F.lit(null_text)) for c in cols])
