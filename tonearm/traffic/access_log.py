"""Parse the proxy access log and compute traffic metrics."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tonearm.functions.text import decode_form_value, strip
from tonearm.functions.times import log_time_utc, seconds_between
from tonearm.operators.columns import with_computed

# A line in the combined log format. Captures IP address, timestamp, method with target, and status.
LINE_PATTERN = r'^(\S+).*\[(.+?)\]\s+"(\S+ \S+).*?" (\d+)'
_FIELDS = ("ip", "time_text", "request", "status")

# LINE_PATTERN can backtrack in cubic time, so its match is computed in linear-time steps. These
# truncate a line before its last status, then its last request, then the timestamp's opening
# bracket. (?d) makes \n the only line terminator that a dot doesn't match.
_TRUNCATION_PATTERNS = (r'(?d)^(.*)" \d', r'(?d)^(.*).\]\s++"\S++ \S', r"(?d)^(\S.*)\[")
# Replacing that bracket with a newline delimiter eliminates the backtracking.
_DELIMITED_LINE_PATTERN = r'(?d)^(\S++).*+\n(.+?)\]\s++"(\S++ \S+).*?" (\d++)(?s:.*)'

# A complete, well-formed line. Every group excludes its closing delimiter, so none backtracks.
REQUEST_PATTERN = (
    r'(\S+) - (\S+) \[([^\]]+)\] "([^\s"]+) ([^\s"]+) ([^\s"]+)" '
    r'(\d{3}) (\d{1,18}) "([^"]*)" "([^"]*)"'
)
REQUEST_FIELDS = "client_ip remote_user time_text method target protocol status body_bytes referer agent".split()

_SEARCH_REQUEST_PREFIX = "GET /search?"


def parse_lines(lines: DataFrame) -> DataFrame:
    """Add ``parsed``, ``ip``, ``time_text``, ``request``, ``status`` and ``is_ok`` to each line.

    The fields are the capture groups of `LINE_PATTERN`. Non-matching lines are kept with null
    fields. Only a 2xx status counts as OK, so 304 does not.
    """
    prefix = F.col("line")
    for pattern in _TRUNCATION_PATTERNS:
        prefix = F.regexp_extract(prefix, pattern, 1)
    delimited = F.overlay("line", F.lit("\n"), F.length("_opening") + 1)
    matched = F.regexp_replace(delimited, _DELIMITED_LINE_PATTERN, "$1\n$2\n$3\n$4")
    groups = F.when(F.col("_opening") != "", F.split(matched, "\n"))
    fields = {name: F.col("_groups")[index] for index, name in enumerate(_FIELDS)}
    return with_computed(
        with_computed(lines, "_opening", prefix), "_groups", groups
    ).select(
        *lines.columns,
        fields["ip"].isNotNull().alias("parsed"),
        *(value.alias(name) for name, value in fields.items()),
        fields["status"].startswith("2").alias("is_ok"),
    )


def with_request_time(parsed: DataFrame) -> DataFrame:
    """Add ``requested_at``: the line's timestamp in UTC, or null if it can't be parsed."""
    return with_computed(parsed, "requested_at", log_time_utc(F.col("time_text")))


def parse_requests(lines: DataFrame) -> DataFrame:
    """Parse each ``line`` into typed columns. ``requested_at`` is null for malformed lines.

    A user, referer or user agent of ``-`` becomes null. Other text is neither changed nor decoded.
    """
    replacement = "\n".join(f"${index + 1}" for index in range(len(REQUEST_FIELDS)))
    matched = F.regexp_replace("line", rf"^{REQUEST_PATTERN}\z", replacement)
    groups = F.when(~F.col("line").contains("\n"), F.split(matched, "\n"))
    fields = {
        name: F.get("_groups", index) for index, name in enumerate(REQUEST_FIELDS)
    }
    for name in ("remote_user", "referer", "agent"):
        fields[name] = F.nullif(fields[name], F.lit("-"))
    for name, data_type in (("status", "int"), ("body_bytes", "bigint")):
        fields[name] = fields[name].cast(data_type)
    parsed = with_computed(lines, "_groups", groups).withColumns(fields)
    return with_request_time(parsed).drop("_groups", "time_text")


def log_date() -> Column:
    """Return a line's ingestion date, which may be later than its request date."""
    return F.col("ingest_ts").cast("date").alias("log_date")


def route() -> Column:
    """Return a parsed request's first path segment: ``/artist`` for ``GET /artist/x?y``."""
    path = F.substring_index(F.substring_index("request", " ", -1), "?", 1)
    return F.substring_index(path, "/", 2)


def count_status_class(first_digit: str) -> Column:
    """Return an aggregate expression that counts parsed lines in one HTTP status class."""
    return F.count_if(F.col("status").startswith(first_digit))


def aggregate_route_traffic(parsed: DataFrame) -> DataFrame:
    """Count requests, visitors and statuses per day and route. Unparsed lines have a null route."""
    return parsed.groupBy(log_date(), route().alias("route")).agg(
        F.count("*").alias("requests"),
        F.count_distinct("ip").alias("visitors"),
        count_status_class("2").alias("ok"),
        count_status_class("4").alias("client_errors"),
        count_status_class("5").alias("server_errors"),
    )


def aggregate_search_terms(lines: DataFrame) -> DataFrame:
    """Return search and visitor counts and first and last seen times per lowercased query.

    The log includes searches whose usage events were lost. Undecodable queries are dropped.
    """
    candidates = parse_lines(
        lines.filter(F.col("line").contains(_SEARCH_REQUEST_PREFIX))
    )
    searches = candidates.filter(F.col("request").startswith(_SEARCH_REQUEST_PREFIX))
    query_string = F.substr("request", F.lit(len(_SEARCH_REQUEST_PREFIX) + 1))
    raw_terms = searches.withColumn(
        "typed", F.regexp_extract(query_string, "(?:^|&)q=([^&]*)", 1)
    )
    return (
        with_computed(
            raw_terms, "query", F.lower(strip(decode_form_value(F.col("typed"))))
        )
        .filter(F.col("query") != "")
        .groupBy("query")
        .agg(
            F.count("*").alias("searches"),
            F.count_distinct("ip").alias("visitors"),
            F.min("ingest_ts").alias("first_seen"),
            F.max("ingest_ts").alias("last_seen"),
        )
    )


def compute_ingest_lag(parsed: DataFrame) -> DataFrame:
    """Compute ingestion lag statistics per request date.

    The archive is partitioned by ingestion date, so ``misfiled`` lines are in another day's
    partition. Reading all of a day's traffic requires the partitions up to ``last_log_date``.
    """
    request_date = F.col("requested_at").cast("date")
    lag = seconds_between(F.col("requested_at"), F.col("ingest_ts")).cast("double")
    return (
        with_request_time(parsed)
        .filter(F.col("requested_at").isNotNull())
        .groupBy(request_date.alias("request_date"))
        .agg(
            F.count("*").alias("lines"),
            F.count_if(log_date() != request_date).alias("misfiled"),
            F.max(log_date()).alias("last_log_date"),
            F.avg(lag).alias("avg_lag_seconds"),
            F.max(lag).alias("max_lag_seconds"),
        )
    )


def estimate_rolling_visitors(
    parsed: DataFrame, window_days: int = 7, precision: int = 14
) -> DataFrame:
    """Return daily request counts with approximate daily and trailing-window distinct visitors.

    Each day is aggregated into one HyperLogLog sketch, and the sketches are merged per window.
    The default precision has a standard error of 0.8%.
    """
    daily = (
        parsed.filter("parsed")
        .groupBy(log_date())
        .agg(
            F.count("*").alias("requests"),
            F.hll_sketch_agg("ip", precision).alias("sketch"),
        )
    )
    is_window_end = F.col("age") == 0
    return (
        daily.withColumn("age", F.explode(F.lit(list(range(window_days)))))
        .groupBy(F.date_add("log_date", F.col("age")).alias("log_date"))
        .agg(
            F.max(F.when(is_window_end, F.col("requests"))).alias("requests"),
            F.max(F.when(is_window_end, F.hll_sketch_estimate("sketch"))).alias(
                "visitors"
            ),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias(
                f"visitors_{window_days}d"
            ),
        )
        .filter(F.col("requests").isNotNull())
    )
