"""DuckDB SQL equivalents of the shared column expressions.

Each package has a ``duckdb_sql`` module with reference implementations of its queries, written for
clarity rather than scale. The tests compare Spark results against them; no job runs them.
"""

_WHITESPACE_PATTERN = r"[\t-\r\x{85}\pZ]"
_DECIMAL_PATTERN = r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?"


def strip(text: str) -> str:
    return f"regexp_replace({text}, '^{_WHITESPACE_PATTERN}+|{_WHITESPACE_PATTERN}+$', '', 'g')"


def name_key(name: str) -> str:
    return f"lower(strip_accents({name}))"


def truncate_text(text: str, max_length: int) -> str:
    return f"if(length({text}) > {max_length}, left({text}, {max_length}) || '...', {text})"


def rounded_mean(value: str, scale: int) -> str:
    """Return SQL for a rounded mean. Scaling before dividing preserves exact rounding ties."""
    return f"round(fsum(({value})::DOUBLE) * 1e{scale} / count({value})) / 1e{scale}"


def hours(milliseconds: str) -> str:
    return f"round(coalesce({milliseconds}, 0) / 360000) / 10"


def parse_finite_float(trimmed_text: str) -> str:
    value = f"try_cast({trimmed_text} AS FLOAT)"
    return f"if(regexp_full_match({trimmed_text}, '{_DECIMAL_PATTERN}') AND isfinite({value}), {value}, NULL)"


def parse_truncated_int(trimmed_text: str) -> str:
    value = f"try_cast(trunc(try_cast({trimmed_text} AS DOUBLE)) AS INTEGER)"
    return f"if(regexp_full_match({trimmed_text}, '{_DECIMAL_PATTERN}'), {value}, NULL)"


def rank_query(query: str, order_by: str, limit: int | None = None) -> str:
    """Prepend a ``rank`` column to a query, optionally keeping only the top ``limit`` rows."""
    qualify_clause = "" if limit is None else f"QUALIFY rank <= {limit}"
    return f"SELECT (row_number() OVER (ORDER BY {order_by}))::INTEGER AS rank, * FROM ({query}) {qualify_clause}"
