"""Epoch numbers of mixed precision to timestamps.

Producers send ``ts_long`` as seconds (10 digits), milliseconds (13),
microseconds (16) or nanoseconds (19). The rule reads the length of the
number's text, a minus sign counting as a character:

* null or under 10 characters: the fallback;
* exactly 10: epoch seconds;
* 11 or 12: null (not a known precision);
* exactly 13: epoch milliseconds;
* over 13: the first 13 characters as epoch milliseconds.

Text that is not an optional minus followed by digits gives null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tidemark.functions.text import DIGITS, SIGNED_DIGITS


def epoch_text_to_timestamp(
    text: Column, fallback: Column | None = None, digits_only: bool = False
) -> Column:
    """Timestamp from an epoch number given as text (see module doc).

    ``fallback`` is used for null or short text; with no fallback those give
    null. ``digits_only`` rejects a leading minus.
    """
    pattern = DIGITS if digits_only else SIGNED_DIGITS
    n = F.length(text)
    fb = fallback if fallback is not None else F.lit(None).cast("timestamp")
    return (
        F.when(text.isNull(), fb)
        .when(~text.rlike(pattern), F.lit(None).cast("timestamp"))
        .when(n < 10, fb)
        .when(n == 10, F.timestamp_seconds(text.try_cast("bigint")))
        .when(n == 13, F.timestamp_millis(text.try_cast("bigint")))
        .when(n > 13, F.timestamp_millis(F.substring(text, 1, 13).try_cast("bigint")))
        .otherwise(F.lit(None).cast("timestamp"))
    )


def epoch_number_to_timestamp(value: Column, fallback: Column | None = None) -> Column:
    """The same rule for a BIGINT column, judged on its decimal text."""
    return epoch_text_to_timestamp(value.cast("string"), fallback)


def micros_to_timestamp(value: Column) -> Column:
    """Epoch microseconds (the decoded tables' ``ts_long``) to a timestamp."""
    return F.timestamp_micros(value)
