"""Tests that models outperform their baselines on holdout data without target leakage."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from echolake import schemas
from echolake.layers import details, silver
from echolake.models import (
    anomalies,
    failures,
    forecast,
    path_latency,
    probe_classes,
    queries,
    result_types,
    root_cause,
)
from echolake.sources.datasets import MEASUREMENTS
from echolake.statements import build_statement
from tests.support import (
    HOUR,
    NEW_YEAR_EPOCH,
    assert_rows_equal,
    failed,
    make_message_rows,
    ping,
    run_sql,
    to_frame,
    to_pings,
    trace,
    epoch_to_utc,
)

PINGS_SUBQUERY = f"({build_statement('path_pings')})"
TRAINING_PREDICATE = "hour_start < TIMESTAMP '2025-01-01'"

# Holdout rows for each model. The last two columns are the label and the baseline prediction.
HOLDOUT_SQL = {
    queries.failure_prediction: f"""
        SELECT hour_start, prb_id, dst_addr, max(is_failed) = 1,
               avg(max(is_failed)) FILTER ({TRAINING_PREDICATE}) OVER ()
        FROM {PINGS_SUBQUERY} GROUP BY hour_start, prb_id, dst_addr QUALIFY NOT {TRAINING_PREDICATE}
    """,
    queries.latency_forecast: f"""
        SELECT hour_start, prb_id, dst_addr, avg(latency),
               avg(avg(latency)) FILTER ({TRAINING_PREDICATE}) OVER (PARTITION BY prb_id, dst_addr) AS usual
        FROM {PINGS_SUBQUERY} WHERE latency NOTNULL GROUP BY hour_start, prb_id, dst_addr
        QUALIFY NOT {TRAINING_PREDICATE} AND usual NOTNULL
    """,
    queries.unmeasured_path_latency: f"""
        SELECT prb_id, dst_addr, ms, avg(ms) FILTER (trains) OVER (PARTITION BY dst_addr) AS usual
        FROM (SELECT prb_id, dst_addr, min(latency) AS ms, min(event_timestamp) % 5 <> 0 AS trains
              FROM {PINGS_SUBQUERY} WHERE latency NOTNULL GROUP BY ALL)
        QUALIFY NOT trains AND usual NOTNULL AND bool_or(trains) OVER (PARTITION BY prb_id)
    """,
}


def compute_baseline_error_ratio(spark, query, data_dir, power):
    baseline_rows = run_sql(HOLDOUT_SQL[query], data_dir).fetchall()
    model_rows = query(spark, data_dir).collect()
    assert_rows_equal(
        [row[:-1] for row in model_rows], [row[:-1] for row in baseline_rows]
    )
    assert all(0 <= row[-1] < float("inf") for row in model_rows)
    model_error, baseline_error = (
        sum(abs(r[-1] - r[-2]) ** power for r in rows)
        for rows in (model_rows, baseline_rows)
    )
    return model_error / baseline_error if baseline_rows else None


@pytest.mark.parametrize(
    ("query", "power", "bound"),
    [
        (queries.failure_prediction, 2, 0.95),
        (queries.latency_forecast, 1, 0.5),
        (queries.unmeasured_path_latency, 1, 0.7),
    ],
)
def test_model_outperforms_baseline(spark, sample_dir, query, power, bound):
    assert compute_baseline_error_ratio(spark, query, sample_dir, power) < bound


@pytest.mark.parametrize("query", HOLDOUT_SQL)
def test_predictions_are_finite_for_edge_case_rows(spark, odd_dir, query):
    compute_baseline_error_ratio(spark, query, odd_dir, 1)


@pytest.mark.parametrize(
    "predict", [failures.predict_failures, forecast.forecast_latency]
)
def test_hourly_predictions_use_only_earlier_hours(spark, sample_dir, predict):
    pings_df = silver.to_silver(MEASUREMENTS.read(spark, sample_dir))
    cutoff = NEW_YEAR_EPOCH + 3 * HOUR
    is_at_or_after_cutoff = F.col("event_timestamp") >= cutoff
    perturbed_df = pings_df.withColumns(
        {
            "is_failed": F.when(is_at_or_after_cutoff, 1).otherwise(F.col("is_failed")),
            "avg_latency_ms": F.when(is_at_or_after_cutoff, 5).otherwise(1)
            * F.col("avg_latency_ms"),
        }
    )

    def predict_through_cutoff(df):
        predictions = predict(df, NEW_YEAR_EPOCH).collect()
        return [
            (*row[:3], row[-1])
            for row in predictions
            if row.hour_start <= epoch_to_utc(cutoff)
        ]

    assert_rows_equal(
        predict_through_cutoff(perturbed_df), predict_through_cutoff(pings_df)
    )


@pytest.mark.parametrize("make", [ping, failed])
def test_hourly_models_handle_constant_training_data(spark, make):
    pings_df = to_pings(
        spark, [make(NEW_YEAR_EPOCH + hour * HOUR) for hour in range(-80, 2)]
    )
    probabilities = [
        row.probability
        for row in failures.predict_failures(pings_df, NEW_YEAR_EPOCH).collect()
    ]
    assert probabilities == pytest.approx([float(make is failed)] * 2, abs=0.01)
    latencies = [
        row.forecast_ms
        for row in forecast.forecast_latency(pings_df, NEW_YEAR_EPOCH).collect()
    ]
    assert latencies == pytest.approx([10.0] * 2 if make is ping else [])


def test_holdout_path_latency_is_estimated_from_training_paths(spark):
    rows = [
        ping(
            1,
            prb_id=probe,
            dst_addr=str(base_latency),
            avg_value=float(base_latency + probe),
        )
        for probe in (0, 10, 20, 30)
        for base_latency in (100, 200, 300)
    ]
    rows[-1] |= {"event_timestamp": 5, "avg_value": 4_000.0}
    (estimate,) = path_latency.held_out_estimates(to_pings(spark, rows)).collect()
    assert estimate == (30, "300", 4_000.0, pytest.approx(330, abs=0.1))


def test_latency_estimates_are_robust_to_slow_destination_and_outlier(spark):
    paths = [
        (
            probe,
            f"target{target}",
            float((20 * target or 8_000) + probe),
            (probe + target) % 5 == 0,
        )
        for probe in range(30)
        for target in range(10)
    ]
    paths[1] = (0, "target1", 1e12, False)
    paths_df = spark.createDataFrame(paths, ["prb_id", "dst_addr", "actual_ms", "out"])
    estimates = path_latency.estimate_latency(
        paths_df.where("NOT out"), paths_df.where("out")
    ).collect()
    assert len(estimates) == 60
    assert all(abs(row.predicted_ms - row.actual_ms) <= 1 for row in estimates)


@pytest.mark.parametrize("hours", [20, 50, 51])
def test_forecast_fits_small_training_sets(spark, hours):
    rows = [
        ping(NEW_YEAR_EPOCH + hour * HOUR, avg_value=200 * 1.05**hour)
        for hour in range(-hours, 1)
    ]
    (prediction,) = forecast.forecast_latency(
        to_pings(spark, rows), NEW_YEAR_EPOCH
    ).collect()
    assert prediction.forecast_ms == pytest.approx(200, abs=1)


def test_probe_clusters_are_compact(spark, sample_dir):
    actual = queries.probe_quality_clusters(spark, sample_dir).collect()
    profiles_sql = f"""
        SELECT prb_id, min(latency), list_sort(list(latency))[(count(latency) + 1) // 2],
               avg(is_success), avg(((0 < rcvd AND rcvd < sent) IS TRUE)::INTEGER)
        FROM ({build_statement("pings")}) WHERE prb_id NOTNULL GROUP BY prb_id HAVING count(latency) >= 10
    """
    assert_rows_equal(
        [row[:-1] for row in actual], run_sql(profiles_sql, sample_dir).fetchall()
    )

    labels = np.array([row.cluster for row in actual])
    features = np.array([[*np.log1p(row[1:3]), *row[3:5]] for row in actual])
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    assert set(labels) == {0, 1, 2, 3}
    centroids = np.array([features[labels == label].mean(axis=0) for label in range(4)])
    squared_distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
    assert (squared_distances.argmin(axis=1) == labels).mean() >= 0.95
    assert ((features - centroids[labels]) ** 2).sum() <= 0.65 * (features**2).sum()


@pytest.mark.parametrize(
    ("latencies", "classes"),
    [([5.0, 5.0], [0, 0]), ([5.0] * 30 + [5.001, 5.002, 900.0], [0] * 30 + [1, 2, 3])],
)
def test_clustering_uses_as_many_clusters_as_distinct_profiles_allow(
    spark, latencies, classes
):
    rows = [
        ping(prb_id=probe, avg_value=latency_ms)
        for probe, latency_ms in enumerate(latencies)
    ] * 10
    clusters_df = probe_classes.classify_probes(to_pings(spark, rows))
    assert_rows_equal(clusters_df.select("prb_id", "cluster"), enumerate(classes))


def test_type_inference_is_accurate_on_holdout_rows(spark, sample_dir):
    predictions = queries.measurement_type_inference(spark, sample_dir).collect()
    expected_sql = f"""
        SELECT msm_id, prb_id, event_timestamp, measurement_type FROM bronze_measurements
        WHERE measurement_type IS NULL
           OR measurement_type IN {result_types.TYPES} AND event_timestamp % 10 = 0
    """
    assert_rows_equal(
        [row[:-1] for row in predictions], run_sql(expected_sql, sample_dir).fetchall()
    )
    assert {row.predicted_type for row in predictions} == set(result_types.TYPES)
    is_correct = [
        row.predicted_type == row.measurement_type
        for row in predictions
        if row.measurement_type
    ]
    assert np.mean(is_correct) > 0.95


def test_type_inference_predicts_only_labels_seen_in_training(spark):
    rows = (
        [ping(1)] * 5
        + [{"measurement_type": "ntp"}] * 5
        + [ping(7, measurement_type=None), {}]
    )
    predictions_df = result_types.infer_types(to_frame(spark, rows, schemas.BRONZE))
    assert_rows_equal(
        predictions_df.select("event_timestamp", "predicted_type"),
        [(7, "ping"), (None, "ntp")],
    )


def test_detects_injected_anomalies_on_slow_and_fast_paths(spark):
    injected_anomalies = {
        (1, 5): {"avg_value": 60.0},
        (9, 6): {"rcvd": 1},
        (4, 7): {"ttl": 44},
    }
    rows = [
        ping(
            hour * HOUR,
            prb_id=probe,
            ttl=50 + probe,
            avg_value=20.0 * probe + hour % 3 / 2,
        )
        | injected_anomalies.get((probe, hour), {})
        for probe in range(1, 11)
        for hour in range(24)
    ]
    scores_df = anomalies.score_path_hours(to_pings(spark, rows))
    assert scores_df.count() == len(rows)
    assert_rows_equal(
        scores_df.where("is_anomaly").select(
            "prb_id", F.hour("hour_start"), "main_signal"
        ),
        [(1, 5, "latency"), (9, 6, "loss"), (4, 7, "ttl")],
    )


def test_frequent_outages_are_still_flagged_as_anomalies(spark):
    rows = [
        (ping if (hour + probe) % 20 else failed)(hour * HOUR, prb_id=probe, ttl=50)
        for probe in range(10)
        for hour in range(40)
    ]
    scores_df = anomalies.score_path_hours(to_pings(spark, rows))
    counts_df = scores_df.groupBy("packet_loss", "is_anomaly", "main_signal").count()
    assert_rows_equal(counts_df, [(0.0, False, None, 380), (1.0, True, "loss", 20)])


def test_anomaly_scores_are_finite_for_edge_case_rows(spark, odd_dir):
    scores = [
        row.score for row in queries.path_anomaly_scores(spark, odd_dir).collect()
    ]
    assert len(scores) == len(
        run_sql(build_statement("path_hours"), odd_dir).fetchall()
    )
    assert np.isfinite(scores).all()


def test_root_cause_identifies_injected_fault_not_adjacent_elements(spark):
    # Each probe reaches each target through its own gateway, an edge router and one of two core routers.
    gateway = "192.168.1.1"
    routes = {
        (probe, f"target{target}"): [
            gateway,
            f"edge{probe // 2}",
            f"core{(probe + target) % 2}",
        ]
        for probe in range(8)
        for target in range(6)
    }
    faults_by_hour = {
        1: {"core0"},
        2: {"edge1", "core1"},
        3: {7, gateway},
        4: {"target2"},
    }

    complete_traces = [
        trace(*path, 0, [*route, path[1]]) for path, route in routes.items()
    ]
    truncated_traces = [trace(*path, HOUR, route[:2]) for path, route in routes.items()]
    pings = [
        ping(
            hour * HOUR,
            prb_id=probe,
            dst_addr=target,
            rcvd=len(fault - {probe, target, *route}),
        )
        for hour, fault in faults_by_hour.items()
        for (probe, target), route in routes.items()
    ]
    traces_df = details.traces(
        to_frame(
            spark,
            make_message_rows(complete_traces + truncated_traces),
            schemas.MESSAGES,
        )
    )
    causes_df = root_cause.find_root_causes(to_pings(spark, pings), traces_df)
    element_cols = ("kind", "addr", "next_addr", "local_prb_id")
    assert_rows_equal(
        causes_df.select(F.hour("period_start"), *element_cols, "explained_paths"),
        [
            (1, "router", "core0", None, None, 24),
            (2, "link", "edge1", "core1", None, 6),
            (3, "router", gateway, None, 7, 6),
            (4, "destination", "target2", None, None, 8),
        ],
    )


def test_root_cause_metrics_are_consistent_for_edge_case_rows(spark, odd_dir):
    for cause in queries.incident_root_cause(spark, odd_dir).collect():
        assert 2 <= cause.explained_paths <= cause.down_paths <= cause.paths
        assert 0 < cause.score < 1
