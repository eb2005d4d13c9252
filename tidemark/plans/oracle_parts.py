"""Shared fragments of the DuckDB SQL that states, independently of Spark,
what several jobs return. The fragments are plain SQL text; the job modules
compose them into SQL that states each result, and the tests run it
with DuckDB over the same Parquet tables and compare."""

from __future__ import annotations

# Java white space (space, tab, line breaks, form feed, separator controls and
# the Unicode space separators except the no-break spaces) as an RE2 class.
BLANK_RE = (
    r"[\t\n\x{0B}\f\r\x{1C}-\x{1F} \x{1680}\x{2000}-\x{2006}"
    r"\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]*"
)


def not_blank_sql(col: str) -> str:
    return f"({col} IS NOT NULL AND NOT regexp_full_match({col}, '{BLANK_RE}'))"


def once_per_offset_sql(table: str, key: str = "msg_offset") -> str:
    """One row per key of a table whose rows sharing the key are copies."""
    return (
        f"(SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY {key}) AS _k FROM {table}) "
        f"WHERE _k = 1)"
    )


def micros_ts_sql(col: str) -> str:
    return f"make_timestamp({col})"


def window_start_sql(col_micros: str, seconds: int) -> str:
    size = seconds * 1_000_000
    return f"make_timestamp({col_micros} - (({col_micros} % {size}) + {size}) % {size})"


def self_trade_ratio_sql(source: str, groups: list[str], *, sign: str | None = None) -> str:
    """CTE body list computing ``total``, ``self_amount``, ``two_sided`` and
    ``n_rows`` per group from ``source`` (a CTE name with the order columns).
    Produces CTEs ``_rv``, ``_ra`` and ``_rg``."""
    g = ", ".join(groups)
    w = sign or "1"
    return f"""
_rv AS (
  SELECT {g}, acct_id, lower(trade_dir) AS _d, ({w}) AS _w,
         order_price * (order_vol // 1000) * (CASE WHEN order_type <> 0 THEN -1 ELSE 1 END) * ({w}) AS _amt
  FROM {source}
  WHERE order_type IS NOT NULL AND order_price IS NOT NULL AND order_vol IS NOT NULL
    AND {not_blank_sql('acct_id')} AND {not_blank_sql('trade_dir')}
    AND order_vol // 1000 > 0
),
_ra AS (
  SELECT {g}, acct_id, sum(_amt) AS _amt,
         sum(CASE WHEN _d = 'b' THEN _amt END) AS _buy,
         sum(CASE WHEN _d = 's' THEN _amt END) AS _sell,
         sum(CASE WHEN _d = 'b' THEN _w END) AS _nb,
         sum(CASE WHEN _d = 's' THEN _w END) AS _ns
  FROM _rv GROUP BY {g}, acct_id
),
_rg AS (
  SELECT {g}, CAST(sum(_amt) AS HUGEINT) AS total,
         CAST(coalesce(sum(CASE WHEN _nb > 0 AND _ns > 0 THEN coalesce(_buy, 0) + coalesce(_sell, 0) END), 0) AS HUGEINT) AS self_amount,
         count(CASE WHEN _nb > 0 AND _ns > 0 THEN 1 END) AS two_sided
  FROM _ra GROUP BY {g}
)"""


def ratio_value_sql(num: str = "self_amount", den: str = "total", places: int = 2) -> str:
    scale = 10**places
    return (
        f"(sign({num}) * ((2 * {scale} * abs({num}) + {den}) // (2 * {den})) / {float(scale)})"
    )
