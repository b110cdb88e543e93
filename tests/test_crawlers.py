"""Test crawler detection. All log lines and addresses are synthetic."""

from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from tests.support import create_df, rows
from tonearm import schemas
from tonearm.sources.tables import read_table
from tonearm.traffic.access_log import parse_lines, aggregate_route_traffic
from tonearm.traffic.crawlers import flag_crawlers, exclude_crawlers

BROWSER_USER_AGENT = "Browser/1.0"


def build_visit_log_lines(
    ip,
    count,
    interval_seconds=30.0,
    target="/",
    status=200,
    referer="http://site/",
    agent=BROWSER_USER_AGENT,
):
    timestamps = (
        datetime(2025, 3, 1) + timedelta(seconds=interval_seconds * index)
        for index in range(count)
    )
    request = f'"GET {target} HTTP/1.1" {status} 5 "{referer}" "{agent}"'
    return [(ts, f"{ip} - - [{ts:%d/%b/%Y:%X} +0000] {request}") for ts in timestamps]


@pytest.fixture(scope="module")
def parsed(spark):
    lines = [
        *build_visit_log_lines("reader", 20),
        *build_visit_log_lines("bookmark", 2, referer="-"),
        *(
            line
            for user in range(5)
            for line in build_visit_log_lines("office", 50, 1, agent=f"Browser/{user}")
        ),
        *build_visit_log_lines(
            "honest", 1, agent="Gatherer/2 (+http://crawl.example/)"
        ),
        *build_visit_log_lines("disguised", 20, referer="-"),
        *build_visit_log_lines("scanner", 10, target="/admin/login", status=404),
        *build_visit_log_lines("curious", 1, target="/admin", status=404),
        *build_visit_log_lines("hammer", 200, 0.1),
        (datetime(2025, 3, 1), "garbled"),
    ]
    return parse_lines(create_df(spark, schemas.ACCESS_LOG, lines))


def test_flags_each_crawler_type_with_reasons(parsed):
    assert rows(flag_crawlers(parsed), "ip", "is_crawler", "reasons") == [
        ("bookmark", False, ""),
        ("curious", False, ""),
        ("disguised", True, "no_referer"),
        ("hammer", True, "bursts"),
        ("honest", True, "declared_agent"),
        ("office", False, ""),
        ("reader", False, ""),
        ("scanner", True, "probing, mostly_errors"),
    ]


def test_exclude_crawlers_keeps_all_human_requests(parsed):
    human_counts_df = exclude_crawlers(parsed).groupBy("ip").count()
    assert rows(human_counts_df) == [
        ("bookmark", 2),
        ("curious", 1),
        ("office", 250),
        ("reader", 20),
    ]


def test_filtered_route_traffic_counts_only_human_requests(parsed):
    assert [
        row[1:] for row in rows(aggregate_route_traffic(exclude_crawlers(parsed)))
    ] == [
        ("/", 272, 3, 272, 0, 0),
        ("/admin", 1, 1, 0, 1, 0),
    ]


def test_flags_meet_precision_and_recall_against_latest_operator_labels(
    spark, data_root
):
    data_dir = str(data_root / "sf0.1")
    reviews_df = spark.read.parquet(f"{data_dir}/client_reviews.parquet").dropna()
    latest_labels_df = reviews_df.groupBy("client_ip").agg(
        F.max_by("automated", "review_id")
    )
    clients_df = flag_crawlers(parse_lines(read_table(spark, data_dir, "access_log")))
    flag_label_pairs = rows(
        clients_df.join(latest_labels_df.toDF("ip", "automated"), "ip"),
        "is_crawler",
        "automated",
    )
    flagged_count, automated_count = map(sum, zip(*flag_label_pairs))
    assert flag_label_pairs.count((True, True)) >= 0.85 * flagged_count
    assert flag_label_pairs.count((True, True)) >= 0.7 * automated_count > 0


def test_detects_sample_crawlers_with_spoofed_user_agents(spark, data_root):
    def get_flagged_ips(df):
        clients_df = flag_crawlers(parse_lines(df))
        return set(rows(clients_df.filter("is_crawler AND requests > 9"), "ip"))

    lines_df = read_table(spark, str(data_root / "sf0.1"), "access_log")
    grouped_by_ip = parse_lines(lines_df).filter("parsed").groupBy("ip")
    crawl_share_df = grouped_by_ip.agg(
        F.expr("avg(int(line LIKE '%crawl%')) AS share"), F.count("*").alias("n")
    )
    declared_ips = set(rows(crawl_share_df.filter("share > 0.5 AND n > 9"), "ip"))
    flagged_ips = get_flagged_ips(
        lines_df.withColumn(
            "line", F.regexp_replace("line", '"[^"]*"$', f'"{BROWSER_USER_AGENT}"')
        )
    )
    assert len(flagged_ips & declared_ips) >= 0.9 * len(declared_ips) > 0
    assert len(flagged_ips) < 0.1 * crawl_share_df.count()
