"""Tests for model output rows, holdout accuracy and data leakage."""

import math
from collections import Counter, defaultdict

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import avg, col

from firstlight.models import (
    bots,
    carts,
    forecast,
    outliers,
    recommendations,
    returns,
    segments,
)
from firstlight.models.behaviour import build_behaviour_features
from firstlight.models.classifier import Classifier
from firstlight.models.evaluation import QUALITY_FILE
from firstlight.schemas import EVENT_SCHEMA, LAUNCH_SCHEMA
from firstlight.sources.files import Folder
from firstlight.sources.tables import read_feeds, read_table
from tests.awkward_data import DAY, START_MS, epoch_ms_to_datetime
from tests.helpers import (
    assert_same_rows,
    make_dataframe,
    session_settings,
    query_duckdb,
)


def roc_area(scores, labels) -> float:
    labels = np.array(labels, dtype=bool)
    positives = labels.sum()
    rank_sum = pd.Series(scores).rank()[labels].sum()
    return (
        (rank_sum - positives * (positives + 1) / 2)
        / positives
        / (len(labels) - positives)
    )


def build_valid_messages_sql(table: str, condition: str = "true") -> str:
    """Build a subquery of valid, deduplicated messages, with ``day`` 0 starting the last week."""
    return f"""(
        SELECT *, ts // {DAY} - max(ts // {DAY}) OVER () + 6 AS day
        FROM (SELECT DISTINCT * FROM {table}) WHERE mid <> '' AND ts IS NOT NULL AND {condition}
    )"""


def get_last_week_start(data_dir: str, table: str) -> int:
    return query_duckdb(
        data_dir,
        f"SELECT (max(ts) // {DAY} - 6) * {DAY} FROM {build_valid_messages_sql(table)}",
    )[0][0]


def read_quality_metrics(spark, path) -> dict:
    return Folder(spark, str(path)).read_json(QUALITY_FILE)


def test_classifier_round_trips_and_handles_single_class_or_empty_training_data(
    spark, tmp_path
):
    df = make_dataframe(
        spark,
        "x DOUBLE, y BOOLEAN",
        [(i / 10, i % 10 > 6 - i // 10) for i in range(60)],
    )
    model = Classifier.fit(df, ["x"], "y")
    model.save(Folder(spark, str(tmp_path)))
    assert Classifier.load(Folder(spark, str(tmp_path))) == model
    assert model.weights["x"] > 0
    with pytest.raises(FileExistsError):
        model.save(Folder(spark, str(tmp_path)))

    for train_df, low, high in ((df.where("y"), 0.9, 1), (df.limit(0), 0.5, 0.5)):
        (probability,) = df.select(
            Classifier.fit(train_df, ["x"], "y").probability()
        ).first()
        assert low <= probability <= high


def test_return_model_rows_match_reference(spark, data_dir):
    expected = query_duckdb(
        data_dir,
        f"""SELECT mid, max(day) >= 0 FROM {build_valid_messages_sql("startup_logs")}
        GROUP BY mid HAVING bool_or(day BETWEEN -14 AND -1)""",
    )
    scored_df = returns.device_return_model(spark, data_dir)
    assert_same_rows(
        scored_df.where("probability BETWEEN 0 AND 1").drop("probability"), expected
    )


def test_return_model_is_accurate_without_test_week_leakage(spark, generated, tmp_path):
    logs_df = read_table(spark, generated, "startup_logs")
    scored_pdf = returns.predict_returns(logs_df, str(tmp_path / "all")).toPandas()
    auc = roc_area(scored_pdf.probability, scored_pdf.came_back)
    assert auc >= 0.75
    assert abs(scored_pdf.probability.mean() - scored_pdf.came_back.mean()) <= 0.12
    assert read_quality_metrics(spark, tmp_path / "all")["roc_area"] == pytest.approx(
        auc, abs=0.01
    )

    downsampled_df = logs_df.where(
        f"ts < {get_last_week_start(generated, 'startup_logs')} OR log_id % 2 = 0"
    )
    rescored_df = returns.predict_returns(downsampled_df, str(tmp_path / "thinned"))
    expected = scored_pdf[["mid", "probability"]].itertuples(index=False)
    assert_same_rows(rescored_df.drop("came_back"), expected, tolerance=1e-6)


def test_next_week_predictions_match_backtest(spark, data_dir, tmp_path):
    logs_df = read_table(spark, data_dir, "startup_logs")
    cutoff_ms = get_last_week_start(data_dir, "startup_logs")
    boundary_rows = [{"log_id": -1, "mid": "eve", "ts": cutoff_ms - 1}]
    logs_df = logs_df.unionByName(make_dataframe(spark, LAUNCH_SCHEMA, boundary_rows))
    history_df = logs_df.where(col("ts") < cutoff_ms)
    as_of = f"{epoch_ms_to_datetime(cutoff_ms - 1):%Y-%m-%d}"

    scored_df = returns.predict_returns(logs_df, str(tmp_path / "tested"))
    churn_df = returns.predict_churn(history_df, str(tmp_path / "ahead"), as_of)
    assert_same_rows(
        churn_df, scored_df.select("mid", 1 - col("probability")), tolerance=1e-6
    )
    backtest_df = forecast.backtest_last_week(logs_df, str(tmp_path / "week"))
    assert_same_rows(
        forecast.forecast_next_week(history_df, as_of), backtest_df.drop("devices")
    )


def test_future_timestamp_outliers_do_not_shift_prediction_window(
    spark, generated, tmp_path
):
    logs_df = read_table(spark, generated, "startup_logs")
    future_rows = [
        {"log_id": -days, "mid": "stray", "ts": START_MS + days * DAY}
        for days in (45, 90_000)
    ]
    noisy_logs_df = logs_df.unionByName(
        make_dataframe(spark, LAUNCH_SCHEMA, future_rows)
    )
    last_day = f"{epoch_ms_to_datetime(get_last_week_start(generated, 'startup_logs') + 6 * DAY):%Y-%m-%d}"
    assert_same_rows(
        returns.predict_churn(noisy_logs_df, str(tmp_path / "strays")),
        returns.predict_churn(logs_df, str(tmp_path / "clean"), last_day),
        tolerance=1e-6,
    )
    forecast_df = forecast.forecast_next_week(noisy_logs_df)
    assert_same_rows(forecast_df, forecast.forecast_next_week(logs_df, last_day))


def test_return_model_uses_long_term_history(spark, tmp_path):
    """Both cohorts launch once in the prior two weeks; only regulars were active months earlier."""
    visits = []
    for n in range(60):
        recent_day = 140 + 7 * (n % 10)
        visits += [
            (f"regular-{n}", day) for day in (0, 1, 2, recent_day, recent_day + 7)
        ]
        visits += [(f"passer-by-{n}", recent_day)]
    rows = [
        {"log_id": i, "mid": mid, "ts": START_MS + day * DAY}
        for i, (mid, day) in enumerate(visits)
    ]
    scored_rows = returns.predict_returns(
        make_dataframe(spark, LAUNCH_SCHEMA, rows), str(tmp_path)
    ).collect()
    probabilities = {row.mid: row.probability for row in scored_rows}
    assert probabilities["regular-9"] > probabilities["passer-by-9"] + 0.3


def test_forecast_includes_area_without_recent_history(spark):
    today = START_MS // DAY + 150
    rows = [("old", today - days, 9, 500) for days in range(130, 144)]
    rows += [("new", today - days, 9, 50) for days in (*range(1, 144), 700_000)]
    counts_df = make_dataframe(
        spark, "area STRING, day BIGINT, hour BIGINT, devices BIGINT", rows
    )
    totals = dict(
        forecast.forecast_counts(counts_df, today)
        .groupBy("area")
        .sum("forecast")
        .collect()
    )
    assert 0 < totals["old"] < totals["new"]
    assert sum(totals.values()) == pytest.approx(7 * 50, rel=0.1)


def test_bot_classifier_rows_match_reference(spark, data_dir):
    expected = query_duckdb(
        data_dir,
        f"""SELECT mid, if(is_bot IS NULL, 'unlabelled', if(holdout, 'holdout', 'train')), is_bot
        FROM (SELECT mid FROM {build_valid_messages_sql("startup_logs")} UNION SELECT mid FROM {build_valid_messages_sql("event_logs")})
        LEFT JOIN device_labels USING (mid)""",
    )
    scored_df = bots.bot_device_classifier(spark, data_dir)
    assert_same_rows(scored_df.where("score BETWEEN 0 AND 1").drop("score"), expected)


def test_bot_classifier_is_accurate_without_holdout_label_leakage(
    spark, data_root, tmp_path
):
    data_dir = str(data_root / "sf0.1")
    feeds = read_feeds(spark, data_dir)
    labels_df = read_table(spark, data_dir, "device_labels")
    scored_df = bots.score_bots(*feeds, labels_df, str(tmp_path / "true"))
    holdout_pdf = scored_df.where("label_use = 'holdout'").toPandas()
    assert roc_area(holdout_pdf.score, holdout_pdf.is_bot) >= 0.88

    flipped_labels_df = labels_df.withColumn("is_bot", col("is_bot") != col("holdout"))
    rescored_df = bots.score_bots(*feeds, flipped_labels_df, str(tmp_path / "flipped"))
    assert_same_rows(
        rescored_df.select("mid", "score"),
        scored_df.select("mid", "score"),
        tolerance=1e-6,
    )


def test_label_overrides_score_in_daily_bot_counts(spark):
    scored_rows = [
        ("a", None, 0.9),
        ("b", None, 0.1),
        ("c", True, 0.1),
        ("d", False, 0.9),
    ]
    scored_df = make_dataframe(
        spark, "mid STRING, is_bot BOOLEAN, score DOUBLE", scored_rows
    )
    launches = [
        *((mid, START_MS) for mid in "aabcd"),
        ("", START_MS),
        ("a", START_MS + DAY),
    ]
    counts_df = bots.count_daily_bots_and_humans(
        make_dataframe(spark, "mid STRING, ts BIGINT", launches), scored_df
    )
    assert_same_rows(counts_df, [("2024-02-19", 4, 2, 2), ("2024-02-20", 1, 1, 0)])


def test_dau_without_bots_retains_all_labelled_humans(spark, generated):
    label_counts = query_duckdb(
        generated,
        f"""SELECT strftime(epoch_ms(ts), '%Y-%m-%d'), count(DISTINCT mid),
            count(DISTINCT mid) FILTER (is_bot), count(DISTINCT mid) FILTER (NOT is_bot)
        FROM {build_valid_messages_sql("startup_logs")} LEFT JOIN device_labels USING (mid) GROUP BY 1 ORDER BY 1""",
    )
    rows = sorted(bots.dau_without_bots(spark, generated).collect())
    for row, (day, devices, known_bots, known_humans) in zip(
        rows, label_counts, strict=True
    ):
        assert (row.log_date, row.devices) == (day, devices)
        assert row.bot_devices >= known_bots and row.human_devices >= known_humans


def test_cart_model_rows_match_reference(spark, data_dir):
    events_sql = build_valid_messages_sql("event_logs", "itemid IS NOT NULL")
    expected = query_duckdb(
        data_dir,
        f"""SELECT log_id, mid, itemid, EXISTS (
            FROM event_logs AS cart
            WHERE cart.evid = 'addCart' AND cart.mid = click.mid AND cart.itemid = click.itemid
                AND cart.ts - click.ts BETWEEN 1 AND 1800000
        ) FROM {events_sql} AS click WHERE evid = 'clickItem' AND day >= 0""",
    )
    scored_df = carts.cart_propensity_model(spark, data_dir)
    assert_same_rows(
        scored_df.where("probability BETWEEN 0 AND 1").drop("probability"), expected
    )


def test_cart_model_is_accurate_without_future_data_leakage(spark, generated, tmp_path):
    events_df = read_table(spark, generated, "event_logs")
    scored_pdf = carts.predict_carts(events_df, str(tmp_path / "all")).toPandas()
    assert roc_area(scored_pdf.probability, scored_pdf.carted) >= 0.6
    assert abs(scored_pdf.probability.mean() - scored_pdf.carted.mean()) <= 0.08

    cutoff_ms = get_last_week_start(generated, "event_logs") + 2 * DAY + 600_000
    without_later_carts_df = events_df.where(f"ts < {cutoff_ms} OR evid <> 'addCart'")
    earlier_ids_df = events_df.where(f"ts <= {cutoff_ms}").select("log_id")
    rescored = carts.predict_carts(without_later_carts_df, str(tmp_path / "cut"))
    rescored = rescored.join(earlier_ids_df, "log_id", "left_semi")
    rescored = dict(rescored.select("log_id", "probability").collect())
    original = dict(zip(scored_pdf.log_id, scored_pdf.probability, strict=True))
    assert rescored and rescored == pytest.approx(
        {log_id: original[log_id] for log_id in rescored}
    )


def test_segments_are_compact_and_centroids_are_saved(spark, data_dir, tmp_path):
    events_df = read_table(spark, data_dir, "event_logs")
    result_df = segments.segment_devices(events_df, str(tmp_path / "centres"))
    expected = query_duckdb(
        data_dir,
        f"""SELECT mid, count(*), count(DISTINCT day),
            count(*) FILTER (evid = 'addCart') / count(*),
            count(*) FILTER (evid = 'coupon') / count(*)
        FROM {build_valid_messages_sql("event_logs")} GROUP BY mid""",
    )
    assert_same_rows(result_df.drop("segment"), expected)

    devices_pdf = result_df.toPandas()
    log_counts = np.log(devices_pdf[["event_count", "active_days"]])
    points = np.column_stack(
        [log_counts, devices_pdf.cart_share, devices_pdf.coupon_share]
    )
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    centroids = np.array(
        [points[devices_pdf.segment == segment].mean(axis=0) for segment in range(5)]
    )
    distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert (distances.argmin(axis=1) == devices_pdf.segment).mean() >= 0.95
    assert (
        distances[np.arange(len(points)), devices_pdf.segment].sum()
        <= 0.45 * (points**2).sum()
    )
    sizes_df = spark.read.parquet(str(tmp_path / "centres")).select(
        "segment", "devices"
    )
    assert dict(sizes_df.collect()) == Counter(devices_pdf.segment)


def get_known_and_new_items(data_dir: str) -> tuple[dict[str, set], dict[str, set]]:
    predicate = "itemid IS NOT NULL AND evid IN ('clickItem', 'addFavor', 'addCart')"
    first_seen_sql = f"SELECT mid, itemid, min(day) FROM {build_valid_messages_sql('event_logs', predicate)} GROUP BY ALL"
    known_items = defaultdict(set)
    new_items = defaultdict(set)
    for mid, item, day in query_duckdb(data_dir, first_seen_sql):
        (known_items if day < 0 else new_items)[mid].add(item)
    return dict(known_items), new_items


def test_recommendations_are_complete_rankings_of_unseen_items(
    spark, data_dir, generated, tmp_path
):
    known_items, new_items = get_known_and_new_items(data_dir)
    popularity = Counter(item for items in known_items.values() for item in items)
    rankings = defaultdict(list)
    result_df = recommendations.recommend(
        read_table(spark, data_dir, "event_logs"), str(tmp_path)
    )
    for row in result_df.orderBy("place").collect():
        rankings[row.mid].append(row)

    assert rankings.keys() <= known_items.keys()
    hits = popularity_hits = 0
    for mid, items in known_items.items():
        unseen = sorted(
            popularity.keys() - items, key=lambda item: (-popularity[item], item)
        )
        recommended = {row.itemid for row in rankings[mid]}
        scores = [row.score for row in rankings[mid]]
        assert [row.place for row in rankings[mid]] == list(
            range(1, min(10, len(unseen)) + 1)
        )
        assert len(recommended) == len(scores) and recommended <= set(unseen)
        assert scores == sorted(scores, reverse=True) and all(
            map(math.isfinite, scores)
        )
        hits += bool(recommended & new_items[mid])
        popularity_hits += bool(set(unseen[:10]) & new_items[mid])

    assert read_quality_metrics(spark, tmp_path) == {
        "judged_devices": sum(bool(new_items[mid]) for mid in known_items),
        "hits": hits,
        "popularity_hits": popularity_hits,
    }
    if data_dir == generated:
        assert hits > 1.2 * popularity_hits


def test_recommends_remaining_items_when_most_of_catalogue_is_seen(spark):
    unseen = {7, 1500, 2047, 2048, 2999}
    rows = [("all", item) for item in range(3000)]
    rows += [("most", item) for item in range(3000) if item not in unseen]
    rows += [("few", item) for item in unseen]
    interactions_df = make_dataframe(spark, "mid STRING, itemid BIGINT", rows)
    result_df = recommendations.top_unseen_products(
        interactions_df, recommendations.popularity_baseline(interactions_df), places=8
    )
    expected = [("most", rank, item) for rank, item in enumerate(sorted(unseen), 1)]
    expected += [("few", rank, item) for rank, item in enumerate([*range(7), 8], 1)]
    assert_same_rows(result_df.drop("score"), expected)


def test_forecast_rows_match_reference(spark, data_dir):
    expected = query_duckdb(
        data_dir,
        f"""WITH firsts AS (
            FROM {build_valid_messages_sql("startup_logs")}
            QUALIFY row_number() OVER (PARTITION BY day, mid ORDER BY ts, log_id) = 1
        ), grid AS (
            SELECT DISTINCT area, (ts // {DAY} - day) * 24 + i AS hour
            FROM firsts, range(168) AS hours(i) WHERE day < 0
        )
        SELECT area, strftime(epoch_ms(hour * 3600000), '%Y-%m-%d'), printf('%02d', hour % 24), (
            SELECT count(*) FROM firsts AS f
            WHERE f.area IS NOT DISTINCT FROM grid.area AND f.ts // 3600000 = hour
        ) FROM grid""",
    )
    forecast_df = forecast.hourly_dau_forecast(spark, data_dir)
    assert_same_rows(
        forecast_df.where("forecast BETWEEN 0 AND 1e9").drop("forecast"), expected
    )


def test_forecast_beats_previous_week_baseline_without_test_week_leakage(
    spark, generated, tmp_path
):
    logs_df = read_table(spark, generated, "startup_logs")
    backtest_df = forecast.backtest_last_week(logs_df, str(tmp_path / "all"))
    errors = read_quality_metrics(spark, tmp_path / "all")
    squared_error = sum(
        (row.forecast - row.devices) ** 2 for row in backtest_df.collect()
    )
    assert errors["forecast_squared_error"] == pytest.approx(squared_error)
    assert squared_error < 0.8 * errors["week_before_squared_error"]

    downsampled_df = logs_df.where(
        f"ts < {get_last_week_start(generated, 'startup_logs')} OR log_id % 2 = 0"
    )
    rerun_df = forecast.backtest_last_week(downsampled_df, str(tmp_path / "thinned"))
    assert_same_rows(rerun_df.drop("devices"), backtest_df.drop("devices"))


def test_high_traffic_forecast_is_robust_to_past_spikes_and_outages(spark):
    trend = np.array([0.9, 0.95, 0.98, 1, 1, 1])
    weekday_factors = np.array([1, 1, 1, 1, 1.1, 1.3, 1.3])
    hour_factors = 2 + np.sin(np.arange(24) / 4)
    means = np.einsum(
        "a,w,d,h->awdh", np.array([400, 100, 20]), trend, weekday_factors, hour_factors
    )
    for week, hour in ((1, 10), (2, 20), (3, 6)):
        means[:, week, 3, hour] *= 10
    means[:, 3, 5, 19] = 0
    device_counts = np.random.default_rng(1).poisson(means)
    rows = [
        (str(area), START_MS // DAY + 7 * week + weekday, hour, int(count))
        for (area, week, weekday, hour), count in np.ndenumerate(device_counts)
    ]
    counts_df = make_dataframe(
        spark, "area STRING, day BIGINT, hour BIGINT, devices BIGINT", rows
    )
    errors = forecast.compute_forecast_errors(
        forecast.forecast_counts(counts_df, START_MS // DAY + 35)
    )
    assert errors["forecast_squared_error"] < 0.7 * errors["week_before_squared_error"]


def test_injected_scraper_is_top_daily_outlier(spark, generated, tmp_path):
    startups_df, events_df = read_feeds(spark, generated)
    # Simulate a scraper that adds 600 products to favourites, one per second, with no app launch.
    scraper_events = [
        {
            "log_id": -i,
            "mid": "scraper",
            "evid": "addFavor",
            "itemid": i,
            "ts": START_MS + 1000 * i,
        }
        | {"arrived_at": epoch_ms_to_datetime(START_MS)}
        for i in range(1, 601)
    ]
    events_df = events_df.unionByName(
        make_dataframe(spark, EVENT_SCHEMA, scraper_events)
    )
    ranked_rows = outliers.detect_outlier_devices(
        startups_df, events_df, str(tmp_path), places=5
    ).collect()
    (top,) = [
        row for row in ranked_rows if (row.log_date, row.place) == ("2024-02-19", 1)
    ]
    assert (top.mid, top.launches, top.event_count) == ("scraper", 0, 600)
    assert top.reason.startswith("high ")
    assert set(Counter(row.log_date for row in ranked_rows).values()) == {5}


def test_top_unsupervised_outliers_are_mostly_bots(spark, generated):
    top_outliers_df = outliers.unusual_device_days(spark, generated).where("place <= 3")
    labelled_df = top_outliers_df.join(
        read_table(spark, generated, "device_labels"), "mid"
    )
    assert labelled_df.agg(avg(col("is_bot").cast("int"))).first()[0] > 0.7


def test_features_for_large_input_use_multiple_partitions_despite_session_config(spark):
    events_df = spark.range(100_000).selectExpr(
        "id log_id",
        "sha1(string(id)) mid",
        "'1' uid",
        "'coupon' evid",
        "id itemid",
        "id ts",
    )
    with session_settings(spark, {"spark.sql.shuffle.partitions": "1"}):
        features_df = build_behaviour_features(
            make_dataframe(spark, LAUNCH_SCHEMA, []), events_df.cache(), "day", "mid"
        )
        assert features_df.rdd.getNumPartitions() > 1
        assert features_df.sparkSession.conf.get("spark.sql.shuffle.partitions") == "1"
    assert_same_rows(
        features_df.groupBy("log_events").count(), [(math.log(2), 100_000)]
    )
    assert events_df.storageLevel.useMemory
    events_df.unpersist()


def test_outlier_scores_are_finite_on_edge_case_data(spark, awkward):
    scores = [
        row.score for row in outliers.unusual_device_days(spark, awkward).collect()
    ]
    assert scores and all(map(math.isfinite, scores))


@pytest.mark.parametrize(
    "query",
    [
        bots.bot_device_classifier,
        bots.dau_without_bots,
        carts.cart_propensity_model,
        forecast.hourly_dau_forecast,
        forecast.hourly_dau_outlook,
        outliers.unusual_device_days,
        recommendations.item_recommendations,
        returns.device_churn_risk,
        returns.device_return_model,
        segments.device_segments,
    ],
)
def test_empty_input_returns_no_rows(spark, empty, query):
    assert query(spark, empty).collect() == []
