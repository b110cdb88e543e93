"""Detect crawlers and other automated clients from their request patterns.

Request volume alone is not a signal: an office or mobile carrier puts many users behind one IP.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tonearm.operators.skew import salted_lookup
from tonearm.traffic.access_log import count_status_class, route
from tonearm.workspace import materialize

# User agent keywords for crawlers and scripts. Crawlers also tend to include their operator's URL.
_BOT_USER_AGENT_PATTERN = (
    r"(?i)bot\b|crawl|spider|scrape|headless|^(?:curl|wget|python|java)|\+https?://"
)
# Paths that only crawlers and scanners request.
_PROBED_ROUTES = (
    "/robots.txt",
    "/sitemap.xml",
    "/admin",
    "/wp-login.php",
    "/.env",
    "/.git",
)

# Per-client ratios are unreliable below this number of requests.
_MIN_REQUESTS = 8
_CRAWLER_SCORE_THRESHOLD = 0.5


def _crawler_signals() -> dict[str, tuple[Column, float]]:
    """Map each crawler signal's name to its condition and standalone confidence."""
    has_min_requests = F.col("requests") >= _MIN_REQUESTS
    return {
        "declared_agent": (F.col("declared_share") >= 0.5, 0.95),
        "no_agent": (F.col("no_agent_share") >= 0.9, 0.3),
        "no_referer": (has_min_requests & (F.col("no_referer_share") >= 0.95), 0.6),
        "probing": (has_min_requests & (F.col("probe_share") >= 0.02), 0.6),
        "mostly_errors": (has_min_requests & (F.col("client_error_share") >= 0.5), 0.4),
        "bursts": (F.col("peak_per_minute") >= 120, 0.5),
    }


def _extract_trailing_fields() -> Column:
    """Return the suffix of a log line starting at the referer field."""
    return F.substring_index("line", '"', -4)


def aggregate_client_behaviour(parsed: DataFrame) -> DataFrame:
    """Return each IP's request count, share of requests per feature and peak requests per minute.

    The rate is measured per user agent, so users who share an IP aren't counted as a single burst.
    """
    trailing_fields = F.split(_extract_trailing_fields(), '"')
    referer = F.get(trailing_fields, 0)
    user_agent = F.get(trailing_fields, 2)
    minute = F.substring_index("time_text", ":", 3)
    minute_counts = (
        parsed.filter("parsed")
        .groupBy("ip", user_agent.alias("agent"), minute)
        .agg(
            F.count("*").alias("lines"),
            F.count_if(referer == "-").alias("no_referer"),
            F.count_if(route().isin(*_PROBED_ROUTES)).alias("probe"),
            count_status_class("4").alias("client_error"),
        )
        .withColumns(
            {
                "declared": F.when(
                    F.col("agent").rlike(_BOT_USER_AGENT_PATTERN), F.col("lines")
                ),
                "no_agent": F.when(F.col("agent") == "-", F.col("lines")),
            }
        )
    )
    features = ("declared", "no_agent", "no_referer", "probe", "client_error")
    return minute_counts.groupBy("ip").agg(
        F.sum("lines").alias("requests"),
        F.max("lines").alias("peak_per_minute"),
        *(
            (F.zeroifnull(F.sum(name)) / F.sum("lines")).alias(f"{name}_share")
            for name in features
        ),
    )


def flag_crawlers(parsed: DataFrame) -> DataFrame:
    """Return `aggregate_client_behaviour` with ``reasons``, ``score`` and ``is_crawler`` added."""
    human_probability, reasons = F.lit(1.0), []
    for name, (condition, confidence) in _crawler_signals().items():
        human_probability = human_probability * F.when(
            condition, 1 - confidence
        ).otherwise(1.0)
        reasons.append(F.when(condition, name))
    clients = aggregate_client_behaviour(parsed).withColumns(
        {
            "reasons": F.concat_ws(", ", *reasons),
            "score": F.round(1 - human_probability, 3),
        }
    )
    return clients.withColumn("is_crawler", F.col("score") >= _CRAWLER_SCORE_THRESHOLD)


def exclude_crawlers(parsed: DataFrame) -> DataFrame:
    """Return parsed fields for IPs not flagged by `flag_crawlers`. Lines are parsed only once."""
    parsed = materialize(
        parsed.filter("parsed").withColumn("line", _extract_trailing_fields()), "parsed"
    )
    crawlers = materialize(
        flag_crawlers(parsed).filter("is_crawler").select("ip"), "crawlers"
    )
    return salted_lookup(
        parsed.drop("line"), crawlers, "ip", "left_anti", spread_by="ingest_ts"
    )
