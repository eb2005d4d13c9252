"""Decoding JSON order messages from a topic.

A record's ``value`` is parsed once into a VARIANT (``try_parse_json``), which
keeps each member's JSON kind. That makes the decoding rules exact:

* values that are not exactly one JSON object (empty, truncated, arrays, an
  object with text after it) give no row;
* of a repeated member the last value counts (sessions and jobs set
  ``spark.sql.variant.allowDuplicateKeys`` for this);
* an integer field takes a JSON integer, or a string holding an optional sign
  and digits ("quoted numbers");
* a string field takes only a JSON string, with escapes decoded and its text
  otherwise unchanged;
* ``pbu`` takes only a JSON number;
* ``ts_sql`` / ``ts_iso`` read either 'yyyy-MM-dd HH:mm:ss.SSS' or
  'yyyy-MM-ddTHH:mm:ss.SSSZ' (UTC);
* a missing member, JSON null, or a value of another kind is null for that
  field only; unknown members are ignored.

Decoders take any DataFrame with a text column, so files can stand in for a
topic; the Kafka reader in ``tidemark.sources.topics`` yields the same shape.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions.text import INTEGER_TEXT

# The order record's fields and their types.
ORDER_FIELDS = [
    ("order_type", "bigint"),
    ("acct_id", "string"),
    ("order_no", "bigint"),
    ("sec_code", "string"),
    ("trade_dir", "string"),
    ("order_price", "bigint"),
    ("order_vol", "bigint"),
    ("pbu", "double"),
    ("order_status", "string"),
    ("ts_long", "bigint"),
    ("ts_sql", "timestamp"),
    ("ts_iso", "timestamp"),
]

# Text timestamp layouts accepted in ts_sql and ts_iso.
SQL_TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss.SSS"
ISO_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSX"
ISO_TIMESTAMP_OUTPUT = "yyyy-MM-dd'T'HH:mm:ss.SSS'Z'"

_VARIANT = "_json"


def parse_objects(df: DataFrame, value_col: str = "value") -> DataFrame:
    """Keep rows whose text is one JSON object; add the parsed VARIANT column.

    The parser stops after the first value and ignores what follows. So the
    text is parsed as the only member of an object inside an array, which fails
    where anything but white space follows it. The member is named ``~`` to come
    last: further members would show up before it in the schema.
    """
    parsed = df.withColumn(_VARIANT, F.expr(f"""try_parse_json(concat('[{{"~":', `{value_col}`, '}}]'))"""))
    # One reference to the parsed value: Spark repeats the parsing for each one in a filter.
    single = parsed.where(F.expr(f"startswith(schema_of_variant({_VARIANT}), 'ARRAY<OBJECT<`~`: OBJECT<')"))
    return single.withColumn(_VARIANT, F.expr(f"variant_get({_VARIANT}, '$[0][\"~\"]')"))


def _path(name: str) -> str:
    return "$." + name


def member_kind(name: str) -> Column:
    """JSON kind of a member: BIGINT, DECIMAL(p,s), DOUBLE, STRING, BOOLEAN,
    OBJECT<...>, ARRAY<...>, VOID (JSON null) or NULL (absent)."""
    return F.expr(f"schema_of_variant(variant_get({_VARIANT}, '{_path(name)}'))")


def member_text(name: str) -> Column:
    """A member as text: a string's content or a number's value."""
    return F.expr(f"try_variant_get({_VARIANT}, '{_path(name)}', 'string')")


def member_literal(name: str, value_col: str = "value") -> Column:
    """A member as sent: a string's content or a number's literal.

    The parsed number no longer tells ``7.0`` or ``7e0`` from ``7``. For such
    numbers the literal comes from the message text: the last one after the
    member's name that has the member's value.
    """
    kind = member_kind(name)
    value = F.expr(f"try_variant_get({_VARIANT}, '{_path(name)}', 'double')")
    pattern = rf'(?<!\\)"{name}"\s*:\s*(-?[0-9][0-9.eE+-]*)'
    literals = F.regexp_extract_all(F.col(value_col), F.lit(pattern), F.lit(1))
    same = F.filter(literals, lambda text: text.try_cast("double") == value)
    return F.when(
        kind.startswith("DECIMAL") | kind.isin("DOUBLE", "FLOAT"), F.coalesce(F.try_element_at(same, F.lit(-1)), member_text(name))
    ).otherwise(member_text(name))


def member_has(name: str) -> Column:
    """True when the object has the member, whatever its value."""
    return member_kind(name) != "NULL"


def member_bigint(name: str) -> Column:
    kind = member_kind(name)
    text = member_text(name)
    return F.when(kind == "BIGINT", F.expr(f"try_variant_get({_VARIANT}, '{_path(name)}', 'bigint')")).when(
        (kind == "STRING") & text.rlike(INTEGER_TEXT), text.try_cast("bigint")
    )


def member_string(name: str) -> Column:
    return F.when(member_kind(name) == "STRING", member_text(name))


def member_double(name: str) -> Column:
    kind = member_kind(name)
    numeric = (kind == "BIGINT") | (kind == "DOUBLE") | (kind == "FLOAT") | kind.startswith("DECIMAL")
    return F.when(numeric, F.expr(f"try_variant_get({_VARIANT}, '{_path(name)}', 'double')"))


def text_timestamp(text: Column) -> Column:
    """UTC timestamp from either accepted text layout, else null."""
    return F.coalesce(
        F.try_to_timestamp(text, F.lit(SQL_TIMESTAMP_FORMAT)),
        F.try_to_timestamp(text, F.lit(ISO_TIMESTAMP_FORMAT)),
    )


def member_timestamp(name: str) -> Column:
    return text_timestamp(member_string(name))


def iso_text(ts: Column) -> Column:
    """Render a timestamp as 'yyyy-MM-ddTHH:mm:ss.SSSZ' (UTC)."""
    return F.date_format(ts, ISO_TIMESTAMP_OUTPUT)


_DECODERS = {
    "bigint": member_bigint,
    "string": member_string,
    "double": member_double,
    "timestamp": member_timestamp,
}


def decode_orders(
    df: DataFrame,
    value_col: str = "value",
    keep: tuple[str, ...] = ("msg_offset",),
    fields: list[tuple[str, str]] | None = None,
    with_raw_ts: bool = False,
) -> DataFrame:
    """Typed order rows from JSON order messages (see module doc).

    ``keep`` names input columns carried through (offsets, broker time).
    ``with_raw_ts`` adds ``ts_raw``: the ``ts_long`` member as text, for epoch
    normalisation.
    """
    fields = fields or ORDER_FIELDS
    objs = parse_objects(df, value_col)
    cols = [F.col(c) for c in keep]
    cols += [_DECODERS[t](name).cast(t).alias(name) for name, t in fields]
    if with_raw_ts:
        cols.append(member_literal("ts_long", value_col).alias("ts_raw"))
    return objs.select(*cols)
