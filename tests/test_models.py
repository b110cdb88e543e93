"""Tests that models beat baselines on held-out rows, avoid data leakage and score edge cases."""

import re
from collections import Counter, defaultdict
from datetime import date

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.support import (
    LARGE_DATA_CONF,
    create_df,
    recorded_plans,
    rows,
    run_duckdb_sql,
    settings,
)
from tonearm import schemas
from tonearm.listening.plays import get_timestamped_plays
from tonearm.models import (
    churn,
    genres,
    popularity,
    queries,
    recommendations,
    skips,
    sound,
)
from tonearm.sources.tables import read_table, read_tables

FEATURES = list(schemas.AUDIO_FEATURES)


def table(df):
    return df.toArrow().to_pandas().sort_values(df.columns[0], ignore_index=True)


def overwrite_held_out_values(df, scored, key, column, value):
    is_held_out = F.col(key).isin(scored[key][scored.held_out].tolist())
    return df.withColumn(column, F.when(is_held_out, value).otherwise(F.col(column)))


def test_genre_model_beats_majority_class_baseline(spark, sample_dir):
    tracks, genre_names = read_tables(spark, sample_dir, "tracks", "genres")
    scored = table(genres.predict_genres(tracks, genre_names))
    split_sql = "SELECT min(id) OVER (PARTITION BY track_id) % 5 = 0 AS side FROM tracks ORDER BY id"
    assert (
        scored.held_out.tolist()
        == run_duckdb_sql(split_sql, sample_dir)["side"].to_pylist()
    )

    holdout = scored[scored.held_out].dropna()
    baseline = (
        holdout.genre_name == scored.genre_name[~scored.held_out].mode()[0]
    ).mean()
    assert (holdout.genre_name == holdout.predicted_genre).mean() > 6 * baseline

    relabelled = overwrite_held_out_values(tracks, scored, "id", "genre_id", 1)
    rescored = table(genres.predict_genres(relabelled, genre_names))
    assert rescored.predicted_genre.equals(scored.predicted_genre)
    scored_in_blocks = table(
        genres.predict_genres(tracks, genre_names, genres_per_block=40)
    )
    assert scored_in_blocks.predicted_genre.equals(scored.predicted_genre)


def test_genre_model_handles_thousands_of_classes(spark):
    vectors = np.random.default_rng(0).random((6_000, len(FEATURES))).tolist()
    records = [
        {
            "id": 5 * n + 1,
            "track_id": str(n),
            "genre_id": n,
            **dict(zip(FEATURES, vector)),
        }
        for n, vector in enumerate(vectors)
    ]
    genre_names = create_df(
        spark, schemas.GENRES, [(n, str(n)) for n in range(len(records))]
    )
    scored = table(
        genres.predict_genres(create_df(spark, schemas.TRACKS, records), genre_names)
    )
    assert scored.predicted_genre.equals(scored.genre_name)


def test_churn_model_predicts_held_out_listeners_without_future_leakage(
    spark, data_root
):
    plays = read_table(spark, str(data_root / "sf0.1"), "plays")
    scored = table(churn.predict_churn(plays))
    holdout = scored[scored.held_out].dropna()
    churned = holdout.churned.astype(bool)
    ranks = holdout.churn_probability.rank()
    assert (ranks[churned].mean() - (churned.sum() + 1) / 2) / (~churned).sum() > 0.68
    assert holdout.churn_probability.mean() == pytest.approx(churned.mean(), abs=0.03)

    is_future_holdout = F.col("username").isin(list(holdout.username.unique())) & (
        F.col("ts") >= "2023"
    )
    first_seq = F.min("seq").over(Window.partitionBy("username"))
    is_kept = ~is_future_holdout | (F.col("seq") == first_seq)
    truncated = (
        get_timestamped_plays(plays)
        .withColumn("is_kept", is_kept)
        .where("is_kept")
        .select(*plays.columns)
    )
    merged = scored.merge(
        table(churn.predict_churn(truncated)), on=["username", "play_month"]
    )
    before_cutoff = merged[merged.play_month < date(2023, 1, 1)]
    assert np.allclose(
        before_cutoff.churn_probability_x, before_cutoff.churn_probability_y, atol=2e-6
    )


def test_churn_labels_require_three_full_months(spark):
    months_by_user = {"ann": (1, 1, 4, 8), "bob": (5, 6)}
    events = [
        (name, f"2021-0{month}-15")
        for name, months in months_by_user.items()
        for month in months
    ]
    records = [
        {"seq": seq, "username": name, "ts": ts, schemas.TRACK_FIELD: "x"}
        for seq, (name, ts) in enumerate(events)
    ]
    actual = churn.predict_churn(create_df(spark, schemas.PLAYS, records))
    assert [(name, month.month, *rest) for name, month, *rest, _ in rows(actual)] == [
        ("ann", 1, 2, True, False),
        ("ann", 4, 1, True, True),
        ("ann", 8, 1, True, None),
        ("bob", 5, 1, False, False),
        ("bob", 6, 1, False, None),
    ]


def test_popularity_model_beats_mean_baseline(spark, sample_dir):
    tracks = read_table(spark, sample_dir, "tracks")
    scored = table(popularity.predict_popularity(tracks))
    holdout = scored[scored.held_out].dropna()
    baseline = np.linalg.norm(
        holdout.popularity - scored.popularity[~scored.held_out].mean()
    )
    assert (
        np.linalg.norm(holdout.popularity - holdout.predicted_popularity)
        < 0.92 * baseline
    )

    relabelled = overwrite_held_out_values(tracks, scored, "id", "popularity", 100)
    rescored = table(popularity.predict_popularity(relabelled))
    assert rescored.predicted_popularity.equals(scored.predicted_popularity)


def test_skip_model_meets_auc_and_calibration_thresholds(spark, sample_dir):
    plays = read_table(spark, sample_dir, "plays")
    scored = table(skips.predict_skips(plays))
    holdout = scored[scored.held_out].dropna()
    skipped = holdout.skipped.astype(bool)
    mean_rank = holdout.skip_probability.rank()[skipped].mean()
    assert (mean_rank - (skipped.sum() + 1) / 2) / (~skipped).sum() > 0.75
    assert holdout.skip_probability.mean() == pytest.approx(skipped.mean(), abs=0.02)

    relabelled = plays.withColumn(
        "skipped", F.expr("if(seq % 5 = 0, NOT skipped, skipped)")
    )
    assert table(skips.predict_skips(relabelled)).skip_probability.equals(
        scored.skip_probability
    )


def test_skip_model_uses_shuffle_joins_only_for_listener_and_track(spark):
    records = [
        {
            "seq": seq,
            "username": f"listener {seq % 301}",
            schemas.ARTIST_FIELD: "skipped" if seq % 2 else "heard",
            schemas.TRACK_FIELD: f"track {seq}" if seq % 3 else "hit",
            "skipped": bool(seq % 2),
        }
        for seq in range(3_000)
    ]
    small_broadcast_conf = {
        **LARGE_DATA_CONF,
        "spark.sql.autoBroadcastJoinThreshold": "8k",
    }
    with settings(spark, small_broadcast_conf), recorded_plans(spark) as plans:
        scored = table(skips.predict_skips(create_df(spark, schemas.PLAYS, records)))
    assert scored.seq.tolist() == list(range(3_000))
    # Most held-out plays have a track unseen in training, so the artist is the only signal.
    assert (scored.skip_probability > 0.5).equals(scored.skipped)
    shuffle_join_keys = re.findall(
        r"(?:SortMerge|ShuffledHash)Join \[(\w+)#.*LeftOuter", "".join(plans)
    )
    assert sorted(shuffle_join_keys) == ["listener", "track"]


def test_models_score_all_edge_case_rows(spark, odd_dir):
    track_count = run_duckdb_sql("FROM tracks", odd_dir).num_rows
    with settings(spark, LARGE_DATA_CONF):
        genre_preds = table(queries.genre_prediction(spark, odd_dir))
        popularity_preds = table(queries.popularity_prediction(spark, odd_dir))
        skip_preds = table(queries.skip_prediction(spark, odd_dir))
    assert len(genre_preds) == len(popularity_preds) == track_count
    assert set(genre_preds.predicted_genre) <= set(
        genre_preds.genre_name[~genre_preds.held_out].dropna()
    )
    assert popularity_preds.predicted_popularity.between(0, 100).all()
    assert skip_preds.seq.is_unique and skip_preds.skip_probability.between(0, 1).all()


def test_models_handle_single_training_row(spark):
    records = [
        {"id": 1, "track_id": "a", "popularity": 40, "genre_id": 1},
        {"id": 5, "track_id": "b"},
    ]
    tracks = create_df(spark, schemas.TRACKS, records)
    genre_names = create_df(spark, schemas.GENRES, [(1, "pop")])
    assert (
        rows(genres.predict_genres(tracks, genre_names), "predicted_genre")
        == [("pop",)] * 2
    )
    assert (
        rows(popularity.predict_popularity(tracks), "predicted_popularity")
        == [(40.0,)] * 2
    )
    plays = create_df(
        spark, schemas.PLAYS, [{"seq": 1, schemas.TRACK_FIELD: "x", "skipped": True}]
    )
    assert 0.5 < skips.predict_skips(plays).first().skip_probability < 1


def validate_recommendations(spark, data_dir):
    """Validate each list and return the recommended, held-out and popularity-baseline pairs."""
    pairs = rows(
        recommendations.build_listening_pairs(read_table(spark, data_dir, "plays"))
    )
    train_artists = defaultdict(set)
    recs_by_listener = defaultdict(list)
    for listener, artist, _, held_out in pairs:
        if not held_out:
            train_artists[listener].add(artist)
    listener_counts = Counter(
        artist for artists in train_artists.values() for artist in artists
    )
    popular_artists = sorted(
        listener_counts, key=lambda artist: (-listener_counts[artist], artist)
    )
    for listener, *entry in rows(queries.artist_recommendations(spark, data_dir)):
        recs_by_listener[listener].append(entry)

    recommended, baseline = set(), set()
    assert set(recs_by_listener) <= set(train_artists)
    for listener, played_artists in train_artists.items():
        candidates = [
            artist for artist in popular_artists if artist not in played_artists
        ]
        ranks, artists, scores = (
            zip(*recs_by_listener[listener]) if candidates else ((), (), ())
        )
        assert list(ranks) == list(range(1, min(10, len(candidates)) + 1))
        assert len(set(artists) & set(candidates)) == len(artists)
        assert list(scores) == sorted(scores, reverse=True)
        recommended |= {(listener, artist) for artist in artists}
        baseline |= {(listener, artist) for artist in candidates[:10]}
    return recommended, {pair[:2] for pair in pairs if pair[3]}, baseline


def test_recommendations_beat_popularity_baseline(spark, sample_dir):
    recommended, held_out, baseline = validate_recommendations(spark, sample_dir)
    assert len(recommended & held_out) > 1.5 * len(baseline & held_out)


def test_rarely_played_artists_influence_recommendations(spark):
    fans = [(group, f"{group} fan {n}") for group in "xy" for n in range(20)]
    fan_plays = [(fan, f"{group} {m}", 3) for group, fan in fans for m in range(9)]
    frequent_plays = [(name, f"favourite {n}", 50) for name in "xy" for n in range(7)]
    rare_plays = [(group, f"{group} {m}", 1) for group in "xy" for m in range(8)]
    pairs = create_df(
        spark,
        "username string, artist string, plays int",
        fan_plays + frequent_plays + rare_plays,
    )
    actual = recommendations.recommend(pairs, k=1).where("username IN ('x', 'y')")
    assert rows(actual, "username", "artist") == [("x", "x 8"), ("y", "y 8")]


def test_recommendations_match_brute_force_scoring(spark, monkeypatch):
    rng = np.random.default_rng(0)
    # The last 30 artists rank low on each factor, but score highest for listeners with mixed factors.
    item_factors = np.zeros((330, 24))
    user_factors = np.zeros((12, 24))
    item_factors[np.arange(300), np.arange(300) % 3] = rng.integers(40, 64, 300) / 64
    item_factors[300:, :3] = rng.integers(24, 40, (30, 3)) / 64
    user_factors[1:, :3] = rng.integers(0, 4, (11, 3))

    def create_factors_df(key_col, vectors):
        records = [(f"{n:03}", 2, vector) for n, vector in enumerate(vectors.tolist())]
        return create_df(
            spark, f"{key_col} string, count long, tastes array<float>", records
        )

    model = create_factors_df("username", user_factors), create_factors_df(
        "artist", item_factors
    )
    monkeypatch.setattr(recommendations, "_learn_tastes", lambda _: model)
    interactions = [(f"{n:03}", f"{m:03}", 1) for n in range(12) for m in (n, 300 + n)]
    expected = []
    for n, scores in enumerate(user_factors @ item_factors.T):
        ranked = [
            m
            for m in np.argsort(-scores, stable=True)
            if scores[m] and m not in (n, 300 + n)
        ]
        expected += [
            (f"{n:03}", rank, f"{m:03}", scores[m])
            for rank, m in enumerate(ranked[:10], 1)
        ]
    pairs = create_df(spark, "username string, artist string, plays int", interactions)
    assert rows(recommendations.recommend(pairs).where("score > 0")) == expected


def test_recommendations_return_fewer_than_k_only_when_candidates_are_exhausted(
    spark, odd_dir
):
    assert validate_recommendations(spark, odd_dir)[0]


def test_recommends_long_tail_artists_when_all_popular_artists_are_played(spark):
    popular_plays = [
        (listener, f"hit {n}", 1) for listener in ("ann", "bob") for n in range(50)
    ]
    rare_plays = [(f"loner {n}", f"rare {n}", 1) for n in range(4)]
    pairs = create_df(
        spark, "username string, artist string, plays int", popular_plays + rare_plays
    )
    actual = recommendations.recommend(pairs, k=3).where("username = 'ann'")
    assert rows(actual, "rank", "artist") == [
        (1, "rare 0"),
        (2, "rare 1"),
        (3, "rare 2"),
    ]


def test_sound_clusters_converge_with_low_inertia(spark, sample_dir):
    actual = table(queries.track_sound_clusters(spark, sample_dir))
    tracks = run_duckdb_sql("FROM tracks ORDER BY id", sample_dir).to_pandas()
    points = tracks[FEATURES].dropna().astype(float)
    assert actual.dropna(how="all", subset=["cluster_id", "distance"]).index.equals(
        points.index
    )

    actual = actual.dropna()
    centroids = points.groupby(actual.cluster_id).mean()
    assert centroids.index.tolist() == list(range(8))
    distances = np.linalg.norm(
        points.to_numpy()[:, None] - centroids.to_numpy(), axis=2
    )
    assigned_distances = distances[
        np.arange(len(points)), actual.cluster_id.astype(int)
    ]
    assert actual.distance.to_numpy() == pytest.approx(assigned_distances)
    assert (assigned_distances == distances.min(axis=1)).mean() > 0.98
    assert (assigned_distances**2).sum() < 0.5 * (
        (points - points.mean()) ** 2
    ).to_numpy().sum()


@pytest.mark.parametrize(("distinct", "clusters"), [(3, 3), (8, 8), (9, 8)])
def test_no_empty_clusters_for_near_duplicate_points(spark, distinct, clusters):
    values = [1.0] * 50 + [i * 1e-7 for i in range(distinct - 1)]
    records = [
        {"id": key, **dict.fromkeys(FEATURES, value)}
        for key, value in enumerate(values)
    ]
    actual = sound.sound_clusters(create_df(spark, schemas.TRACKS, records))
    assert set(rows(actual, "cluster_id")) == set(zip(range(clusters)))


@pytest.mark.parametrize("tables", ["sample_dir", "odd_dir"])
def test_similar_tracks_have_high_recall(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    tracks = run_duckdb_sql(
        "FROM tracks WHERE track_id <> '' ORDER BY id", data_dir
    ).to_pandas()
    points = (
        tracks.dropna(subset=FEATURES)
        .groupby("track_id")[FEATURES]
        .first()
        .astype(float)
    )
    actual = rows(queries.similar_tracks_approx(spark, data_dir))
    assert [row[:2] for row in actual] == [
        (key, n) for key in points.index for n in range(1, 6)
    ]

    hits = 0
    track_index = {key: i for i, key in enumerate(points.index)}
    for i, point in enumerate(points.to_numpy()):
        exact_distances = np.linalg.norm(points.to_numpy() - point, axis=1)
        neighbours = [
            (distance, other) for *_, other, distance in actual[5 * i : 5 * i + 5]
        ]
        assert neighbours == sorted(set(neighbours))
        assert np.allclose(
            [d for d, _ in neighbours],
            [exact_distances[track_index[other]] for _, other in neighbours],
        )
        hits += sum(
            exact_distances[track_index[other]] <= np.partition(exact_distances, 5)[5]
            for _, other in neighbours
        )
    assert hits > 0.98 * len(actual)
