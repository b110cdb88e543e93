"""Tests for the generic operators against brute-force results, with small- and large-data configs."""

import random
import re
from collections import Counter, defaultdict
from datetime import datetime, timedelta
from functools import cache
from itertools import groupby

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.support import LARGE_DATA_CONF, get_final_plan, create_df, rows, settings
from tonearm.operators.as_of import join_as_of_forward
from tonearm.operators.edit_distance import fuzzy_join
from tonearm.operators.neighbours import nearest_neighbours
from tonearm.operators.overlap import top_overlaps
from tonearm.operators.packing import pack_lines
from tonearm.operators.pattern_join import top_k_like_matches
from tonearm.operators.ranking import rank_skewed_groups, top_k_per_group
from tonearm.operators.sessions import sessionize
from tonearm.operators.skew import lookup_join, salted_lookup

START_TIME = datetime(2025, 3, 9, 1, 50)


@pytest.fixture(params=[{}, LARGE_DATA_CONF], ids=["small", "large"])
def either_size(request, spark):
    with settings(spark, request.param):
        yield


@pytest.fixture
def chance():
    return random.Random(7)


def words(rng, alphabet, count, max_length):
    lengths = (rng.randint(0, max_length) for _ in range(count))
    return sorted({"".join(rng.choices(alphabet, k=length)) for length in lengths})


def test_rank_skewed_groups_handles_hot_null_and_rare_keys(spark, either_size, chance):
    records = [
        (chance.choice(["hot", "hot", None, f"rare{n % 50}"]), n % 7, n)
        for n in range(300)
    ]
    sorted_records = sorted(records, key=lambda row: (row[0] or "", -row[1], row[2]))
    expected = {
        row[2]: rank
        for _, group in groupby(sorted_records, key=lambda row: row[0])
        for rank, row in enumerate(group, start=1)
    }
    df = create_df(spark, "owner string, score int, id int", records)
    assert (
        dict(
            rows(rank_skewed_groups(df, "owner", [F.desc("score"), "id"]), "id", "rank")
        )
        == expected
    )


def test_top_k_per_group_applies_limit_before_shuffle(spark):
    df = spark.range(100).withColumn("owner", F.col("id") % 2)
    plan = get_final_plan(top_k_per_group(df, ["owner"], ["id"], 3))
    assert re.search("WindowGroupLimit.*Partial", plan)


def create_skewed_df(spark, count):
    key = F.expr("if(id % 3 = 0, 0, id % 101)")
    return spark.range(count, numPartitions=8).withColumn("key", key)


def test_lookup_join_allows_aqe_skew_join_between_aggregates(spark):
    skew_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    }
    lookup = create_skewed_df(spark, 500).groupBy("key").count()
    with settings(spark, skew_join_conf):
        aggregated = (
            lookup_join(create_skewed_df(spark, 30_000), lookup, "key")
            .groupBy("key")
            .sum("id", "count")
        )
        assert "skew=true" in get_final_plan(aggregated)


@pytest.mark.parametrize("how", ["inner", "left", "left_anti"])
def test_salted_lookup_matches_plain_join_and_distributes_hot_key(spark, how):
    facts = create_skewed_df(spark, 450)
    lookup = spark.range(how == "left_anti", 60).selectExpr("id AS key", "-id AS value")
    with settings(spark, LARGE_DATA_CONF):
        joined = salted_lookup(facts, lookup, "key", how, spread_by="id")
        assert rows(joined) == rows(facts.join(lookup, "key", how))
        key_partitions = rows(joined.select("key", F.spark_partition_id()))
        assert (
            len({partition_id for key, partition_id in key_partitions if key == 0}) > 2
        )


def test_sessionize_splits_only_when_gap_exceeds_timeout(spark, either_size, chance):
    events, expected = [], []
    for owner, count in (("busy", 200), ("quiet", 4)):
        time = START_TIME
        for i in range(count):
            gap_seconds = chance.choice([0, 1, 59, 60, 60.000001, 500])
            time += timedelta(seconds=gap_seconds)
            events.append((owner, time))
            if i == 0 or gap_seconds > 60:
                expected.append([owner, time, time, 0])
            expected[-1][2:] = time, expected[-1][3] + 1
    df = create_df(
        spark, "owner string, at timestamp_ntz", chance.sample(events, len(events))
    )
    actual = sessionize(df, "owner", "at", 60, [F.count("*")])
    assert rows(actual) == [tuple(session) for session in expected]


def test_join_as_of_forward_finds_earliest_match_within_tolerance(
    spark, either_size, chance
):
    def generate_events(count):
        owners = chance.choices(["busy"] * 30 + list("abcdefgh"), k=count)
        times = [
            START_TIME + timedelta(seconds=5 * chance.randrange(90)) for _ in owners
        ]
        return list(zip(owners, times, range(count)))

    left = generate_events(150)
    right = generate_events(40)

    def find_next_event_id(owner, time):
        max_time = time + timedelta(seconds=25)
        candidates = [
            (ts, n)
            for other, ts, n in right
            if other == owner and time <= ts <= max_time
        ]
        return min(candidates)[1] if candidates else None

    dfs = (
        create_df(spark, "owner string, at timestamp_ntz, n int", side)
        for side in (left, right)
    )
    actual = join_as_of_forward(*dfs, "owner", "at", 25).select(
        "n", F.col("next.n").alias("follower")
    )
    assert rows(actual) == [
        (n, find_next_event_id(owner, time)) for owner, time, n in left
    ]


def matches_like_pattern(pattern: str, text: str) -> bool:
    wildcards = {"%": ".*", "_": "."}
    tokens = re.findall(r"(?s)\\?.", pattern)
    regex = "".join(wildcards.get(token, re.escape(token[-1])) for token in tokens)
    return re.fullmatch(regex, text, re.DOTALL) is not None


def test_pattern_join_matches_brute_force(spark, either_size, chance):
    texts = words(chance, "aaabb%_\\.\n🌙", 300, 14)
    infixes = words(chance, "aab%_\\.🌙", 300, 5) + [text[1:] for text in texts[::10]]
    patterns = {*(f"%{infix}%" for infix in infixes), "", "a%", "%b", "ab", "__"}
    expected = [
        (pattern, text, rank)
        for pattern in sorted(patterns)
        for rank, text in enumerate(
            [t for t in texts if matches_like_pattern(pattern, t)][:4], start=1
        )
    ]
    dfs = create_df(spark, "pattern string", zip(patterns)), create_df(
        spark, "text string", zip(texts)
    )
    assert (
        rows(top_k_like_matches(dfs[0], "pattern", dfs[1], "text", ["text"], 4))
        == expected
    )


def test_pattern_join_avoids_catastrophic_backtracking(spark):
    patterns = create_df(spark, "pattern string", [("%a" * 30 + "%b%",)])
    texts = create_df(spark, "text string", [("b" + "a" * 200,)])
    assert (
        rows(top_k_like_matches(patterns, "pattern", texts, "text", ["text"], 1)) == []
    )


@cache
def edits(a: str, b: str, budget: int = 3) -> int:
    """Return the Levenshtein distance between `a` and `b`, capped at `budget`."""
    if not a or not b or not budget:
        return min(len(a) + len(b), budget)
    if a[0] == b[0]:
        return edits(a[1:], b[1:], budget)
    return 1 + min(
        edits(x, y, budget - 1) for x, y in ((a[1:], b), (a, b[1:]), (a[1:], b[1:]))
    )


@pytest.mark.parametrize("crowded_key", [1000, 3], ids=["no key split", "keys split"])
def test_fuzzy_join_finds_all_pairs_within_two_edits(spark, chance, crowded_key):
    def add_typo(word):
        pos = chance.randint(0, len(word))
        return (
            word[:pos]
            + chance.choice(["", "a", "🌙"])
            + word[pos + chance.randint(0, 1) :]
        )

    vocabulary = words(chance, "abc🌙", 150, 30)
    vocabulary += [
        f"the same long beginning {suffix}" for suffix in words(chance, "abc", 60, 5)
    ]
    queries = {add_typo(add_typo(word)) for word in vocabulary * 4}
    queries |= {add_typo(word) for word in sorted(queries)[::3]}
    expected = {
        (a, b, edits(a, b)) for a in queries for b in vocabulary if edits(a, b) <= 2
    }
    dfs = create_df(spark, "typed string", zip(queries)), create_df(
        spark, "known string", zip(vocabulary)
    )
    actual = fuzzy_join(dfs[0], "typed", dfs[1], "known", crowded_key)
    assert set(rows(actual.distinct())) == expected


@pytest.mark.parametrize(
    "masking",
    [(1000, 63), (20, 63), (1, 63), (1, 500)],
    ids=["no mask", "some masked", "mask full", "hundreds masked"],
)
def test_top_overlaps_are_exact_regardless_of_masking(spark, chance, masking):
    sizes = [120, 110, 100, 90, 40] + [6] * 70 + [15] * 200
    memberships = [
        (group, node)
        for group, size in enumerate(sizes)
        for node in chance.sample(range(130 if size == 15 else size + 10), size)
    ]
    groups_by_node = defaultdict(set)
    for group, node in memberships:
        groups_by_node[node].add(group)
    expected = []
    for node, groups in groups_by_node.items():
        scored = sorted(
            (
                -len(groups & other_groups) / len(groups | other_groups),
                other,
                len(groups & other_groups),
            )
            for other, other_groups in groups_by_node.items()
            if other != node and len(groups & other_groups) >= 3
        )
        expected += [
            (node, o, n, -s, rank) for rank, (s, o, n) in enumerate(scored[:4], start=1)
        ]
    df = create_df(spark, "group int, node int", memberships + memberships[:50])
    assert rows(top_overlaps(df, 4, 3, *masking)) == sorted(expected)


def test_pack_lines_preserves_lines_and_respects_size_limit(spark, chance):
    sizes = chance.choices([0, 10, 30, 80, 700, 1500], [5, 50, 50, 20, 1, 1], k=6000)
    lines = [(chance.choice("aaab"), "é" * (size // 2)) for size in sizes]
    bytes_by_day = Counter()
    for day, line in lines:
        bytes_by_day[day] += len(line.encode()) + 1
    files = rows(
        pack_lines(
            create_df(spark, "day string, line string", lines),
            "day",
            bytes_by_day,
            1000,
        )
    )
    unpacked = [(day, line) for day, text in files for line in text.split("\n")]
    assert Counter(unpacked) == Counter(lines)
    assert all(len(text.encode()) < 1000 or "\n" not in text for _, text in files)
    assert len(files) <= bytes_by_day.total() / 500


def collect_neighbours(spark, points, k=5):
    feature_cols = [f"x{axis}" for axis in range(points.shape[1])]
    schema = ", ".join(["key bigint", *(f"{name} double" for name in feature_cols)])
    df = create_df(
        spark, schema, [(key, *point) for key, point in enumerate(points.tolist())]
    )
    return rows(nearest_neighbours(df, "key", feature_cols, k))


def test_nearest_neighbours_have_high_recall_with_duplicates_and_outliers(spark):
    points = np.random.default_rng(3).random((4500, 7))
    points[::3], points[1] = points[0], 1e30
    actual = collect_neighbours(spark, points)
    assert len(
        {(key, other) for key, _, other, _ in actual if key != other}
    ) == 5 * len(points)
    hits = []
    for key, _, other, distance in actual[::7]:
        exact_distances = np.linalg.norm(points - points[key], axis=1)
        assert distance == pytest.approx(exact_distances[other])
        hits.append(exact_distances[other] <= np.partition(exact_distances, 5)[5])
    assert np.mean(hits) > 0.97


@pytest.mark.parametrize("count", [1, 2, 6, 23])
def test_small_arrow_batches_do_not_reduce_neighbour_count(spark, count):
    points = np.random.default_rng(3).random((count, 2))
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "4"}):
        assert len(collect_neighbours(spark, points)) == count * min(5, count - 1)
