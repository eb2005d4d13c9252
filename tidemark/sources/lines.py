"""Decoders for delimited text lines: CSV user records and colon-separated
rating and goods files.

Validation is strict and all on built-in expressions: a line either has the
stated field count and field syntax, or it is rejected (dropped, or turned into
an all-null row, as each job states).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions.text import (
    INTEGER_TEXT,
    is_blank,
    is_decimal_text,
    is_integer_text,
    parse_double,
    parse_long,
    strip_trailing_empty_fields,
)

def field(fields: Column, i: int) -> Column:
    """The 0-based field ``i``, or null when the line has fewer fields."""
    return F.get(fields, F.lit(i))


# A comma and the field after it: enclosed in double quotes up to the next comma
# or the end, or else everything before the next comma, stray quotes included.
CSV_FIELD = r',("[^"]*+(?:""[^"]*+)*+"(?=,|\z)|[^,]*+)'


def csv_fields(line: Column) -> Column:
    """Fields of a CSV line; a double-quoted field may hold commas, and its
    enclosing quotes are removed (a doubled quote inside stands for one)."""
    raw = F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(CSV_FIELD), F.lit(1))
    return F.transform(
        raw,
        lambda f: F.when(
            f.rlike(r'^"[\s\S]*"$') & (F.length(f) >= 2),
            F.regexp_replace(F.substring(f, F.lit(2), F.length(f) - 2), '""', '"'),
        ).otherwise(f),
    )


def decode_user_csv(
    df: DataFrame, line_col: str = "line", keep: tuple[str, ...] = ("msg_offset",), strict: bool = False
) -> DataFrame:
    """``id, first, last, user_id`` from CSV lines with exactly 4 fields.

    Lenient (default): lines with another field count (blank lines included)
    give no row, and the integers are null unless they are an optional sign
    and digits. Adds ``valid``: id is an integer and user_id is an integer or
    empty. ``strict`` fails the job on the first line that is not valid.
    """
    fields = csv_fields(F.col(line_col))
    if strict:
        ok = user_csv_accepted(F.col(line_col))
        df = df.withColumn(
            line_col,
            F.when(F.coalesce(ok, F.lit(False)), F.col(line_col)).otherwise(
                F.raise_error(F.concat(F.lit("malformed CSV line: "), F.col(line_col)))
            ),
        )
    four = df.select(*keep, fields.alias("_f")).where(F.size("_f") == 4)
    f = F.col("_f")
    return four.select(
        *keep,
        parse_long(field(f, 0)).alias("id"),
        field(f, 1).alias("first"),
        field(f, 2).alias("last"),
        parse_long(field(f, 3)).alias("user_id"),
        (is_integer_text(field(f, 0)) & (is_integer_text(field(f, 3)) | (field(f, 3) == ""))).alias("valid"),
    )


def user_csv_accepted(line: Column) -> Column:
    """True when a CSV user line would decode into a valid record."""
    f = csv_fields(line)
    return (F.size(f) == 4) & is_integer_text(field(f, 0)) & (is_integer_text(field(f, 3)) | (field(f, 3) == ""))


def colon_fields(line: Column) -> Column:
    """Fields of a colon-separated line after trailing empty fields are removed."""
    return F.split(strip_trailing_empty_fields(line, ":"), ":", -1)


# Field names of the colon-separated rating record.
RATING_FIELDS = ["goodsId", "userId", "raiting", "viewCounts", "stayMs", "isStar", "buyCounts"]


def rating_valid(fields: Column) -> Column:
    checks = [is_decimal_text(field(fields, i)) for i in range(7)]
    ok = F.size(fields) == 8
    for c in checks:
        ok = ok & c
    return F.coalesce(ok & is_integer_text(field(fields, 7), INTEGER_TEXT), F.lit(False))


def decode_ratings(df: DataFrame, line_col: str = "line", keep: tuple[str, ...] = ("line_no",)) -> DataFrame:
    """Seven doubles and a long per line; any failure gives an all-null row."""
    f = colon_fields(F.col(line_col))
    ok = rating_valid(f)
    cols = [F.when(ok, parse_double(field(f, i))).alias(name) for i, name in enumerate(RATING_FIELDS)]
    cols.append(F.when(ok, parse_long(field(f, 7))).alias("ts"))
    return df.select(*keep, *cols)


def rating_brief_valid(fields: Column) -> Column:
    return F.coalesce(
        (F.size(fields) == 8) & is_integer_text(field(fields, 0)) & is_decimal_text(field(fields, 2)), F.lit(False)
    )


def decode_rating_briefs(df: DataFrame, line_col: str = "line", keep: tuple[str, ...] = ("line_no",)) -> DataFrame:
    """Goods id, user text and rating from eight-field lines; else all null."""
    f = colon_fields(F.col(line_col))
    ok = rating_brief_valid(f)
    return df.select(
        *keep,
        F.when(ok, parse_long(field(f, 0))).alias("goods_id"),
        F.when(ok, field(f, 1)).alias("mid"),
        F.when(ok, parse_double(field(f, 2))).alias("raiting"),
    )


def goods_valid(fields: Column) -> Column:
    return F.coalesce(
        (F.size(fields) == 3) & is_decimal_text(field(fields, 0)) & is_decimal_text(field(fields, 2)), F.lit(False)
    )


def decode_goods(df: DataFrame, line_col: str = "line", keep: tuple[str, ...] = ("line_no",)) -> DataFrame:
    """Id, description and price from three-field lines; else all null."""
    f = colon_fields(F.col(line_col))
    ok = goods_valid(f)
    return df.select(
        *keep,
        F.when(ok, parse_double(field(f, 0))).alias("goodsId"),
        F.when(ok, field(f, 1)).alias("description"),
        F.when(ok, parse_double(field(f, 2))).alias("price"),
    )


def decode_comma_events(df: DataFrame, line_col: str = "line", keep: tuple[str, ...] = ("line_no",),
                        strict: bool = False) -> DataFrame:
    """``id, name, ts`` (epoch milliseconds) from comma lines; blank lines are
    dropped. A line without three fields and an integer time is skipped, or
    with ``strict`` fails the job."""
    parts = F.split(F.col(line_col), ",", 3)
    parsed = df.where(~is_blank(F.col(line_col))).select(
        *keep, F.get(parts, 0).alias("id"), F.get(parts, 1).alias("name"), parse_long(F.get(parts, 2)).alias("ts")
    )
    if strict:
        parsed = parsed.withColumn(
            "ts",
            F.when(F.col("ts").isNull(), F.raise_error(F.lit("malformed comma line"))).otherwise(F.col("ts")),
        )
    return parsed.where(F.col("ts").isNotNull())
