"""The models must beat simple baselines on held-out crashes and handle small or empty inputs."""

import math
from collections import defaultdict
from statistics import fmean, median

import numpy as np
import pytest

from roadledger import jobs
from roadledger.plans.analysis.trends import count_by_borough_month
from roadledger.plans.entities import read_current_crashes, with_lat_lon
from roadledger.plans.models.addresses import ADDRESS_COLUMNS
from tests.dirty_tables import generate_dirty_tables
from tests.support import row_multiset, haversine_metres

MODEL_JOBS = [
    jobs.learned_address_geocoder,
    jobs.injury_risk_model,
    jobs.crash_zone_centres,
    jobs.monthly_crash_forecast,
]


def make_crash(crash_id, lat=None, lon=None, **fields):
    return {
        "collision_id": str(crash_id),
        "latitude": lat and repr(lat),
        "longitude": lon and repr(lon),
        **fields,
    }


def test_geocoder_beats_zip_code_median_baseline(spark, sample_dir):
    crashes = {
        row.collision_id: row
        for row in with_lat_lon(
            read_current_crashes(spark, sample_dir), check_range=True
        ).collect()
    }
    predictions = {
        row.collision_id: row
        for row in jobs.learned_address_geocoder(spark, sample_dir).collect()
    }
    assert set(predictions) == {
        crash_id
        for crash_id, row in crashes.items()
        if row.lat is None or crash_id.endswith("0")
    }

    points_by_zip = defaultdict(list)
    for row in (crashes[crash_id] for crash_id in crashes.keys() - predictions.keys()):
        for zip_code in {row.zip_code, None}:
            points_by_zip[zip_code].append((row.lat, row.lon))
    zip_medians = {
        zip_code: tuple(map(median, zip(*points)))
        for zip_code, points in points_by_zip.items()
    }
    test_pairs = [
        (crashes[crash_id], row)
        for crash_id, row in predictions.items()
        if row.data_split == "test"
    ]
    baseline_error = median(
        haversine_metres(
            (actual.lat, actual.lon),
            zip_medians.get(actual.zip_code, zip_medians[None]),
        )
        for actual, _ in test_pairs
    )
    assert (
        median(
            haversine_metres((actual.lat, actual.lon), prediction[2:])
            for actual, prediction in test_pairs
        )
        <= 0.5 * baseline_error
    )

    address_predictions = {
        (tuple(crashes[crash_id][column] for column in ADDRESS_COLUMNS), row[2:])
        for crash_id, row in predictions.items()
    }
    assert len(address_predictions) == len(
        {address for address, _ in address_predictions}
    )


def test_geocoder_locates_intersection_absent_from_training_data(spark, land):
    offsets = [-0.02, -0.015, -0.01, 0.01, 0.03, 0.04]
    elm_crashes = [
        make_crash(f"n{n}x", 41.3 + offset, -52.2 + offset / 2, on_street_name="Elm")
        for n, offset in enumerate(offsets)
    ]
    ash_crashes = [
        make_crash(f"e{n}x", 41.3 - offset / 2, -52.2 + offset, on_street_name="Ash")
        for n, offset in enumerate(offsets)
    ]
    held_out = make_crash(10, 50.0, 50.0, on_street_name="ash", off_street_name=" ELM")
    swapped_lat_lon = make_crash("swapped", -52.2, 41.3, on_street_name="Elm")
    prediction = jobs.learned_address_geocoder(
        spark, land(crashes=[*elm_crashes, *ash_crashes, swapped_lat_lon, held_out])
    ).first()
    assert haversine_metres(prediction[2:], (41.3, -52.2)) < 30


def test_risk_model_beats_base_rate(spark, sample_dir):
    scored = jobs.injury_risk_model(spark, sample_dir).collect()
    assert len(scored) == read_current_crashes(spark, sample_dir).count()
    base_rate = fmean(row.any_injured for row in scored if row.data_split == "train")
    test_rows = [row for row in scored if row.data_split == "test"]
    assert {row.collision_id[-1] for row in test_rows} == {"0", "5"}

    def log_loss(predict_proba):
        return -fmean(
            math.log(predict_proba(row) if row.any_injured else 1 - predict_proba(row))
            for row in test_rows
        )

    assert log_loss(lambda row: row.injury_probability) <= 0.9 * log_loss(
        lambda _: base_rate
    )


def test_risk_model_does_not_train_on_held_out_crashes(spark, land):
    injury_counts = {1: "0", 2: "0", 10: "4", 15: "1", 3: "many"}
    data_dir = land(
        crashes=[
            make_crash(crash_id, number_of_persons_injured=count)
            for crash_id, count in injury_counts.items()
        ]
    )
    scored = row_multiset(
        jobs.injury_risk_model(spark, data_dir),
        "data_split",
        "any_injured",
        "injury_probability",
    )
    assert scored == {
        ("train", False, 0.25): 2,
        ("test", True, 0.25): 2,
        ("unlabelled", None, 0.25): 1,
    }


def assert_valid_zones(zones_df):
    """Validate the clustering and return the number of zones.

    Zones must be numbered in centroid order, each point must be assigned to its nearest centroid,
    and the centroids must have converged.
    """
    rows = zones_df.collect()
    scale = np.array([1, math.cos(math.radians(median(row.lat for row in rows)))])
    points, assigned_centroids = (
        np.array([row[n : n + 2] for row in rows]) * scale for n in (1, 4)
    )
    zone_numbers = np.array([row.zone_no for row in rows])
    centroids = np.unique(assigned_centroids, axis=0)
    assert (centroids[zone_numbers - 1] == assigned_centroids).all()
    cost = ((points - assigned_centroids) ** 2).sum(axis=1)
    assert cost == pytest.approx(
        ((points[:, None] - centroids) ** 2).sum(axis=2).min(axis=1), rel=1e-4
    )
    cost_after_update = sum(
        points[zone_numbers == n].var(axis=0).sum() * (zone_numbers == n).sum()
        for n in set(zone_numbers)
    )
    assert cost_after_update >= 0.99 * cost.sum()
    return len(centroids)


def test_clustering_converges_to_twenty_zones(spark, sample_dir):
    assert assert_valid_zones(jobs.crash_zone_centres(spark, sample_dir)) == 20


def test_clustering_fills_all_zones_unless_too_few_distinct_points(tight_spark, land):
    dense_points = [
        make_crash(n, 41.3 + n % 15 * 1e-6, -52.2 + n // 15 * 1e-6) for n in range(210)
    ]
    zones_df = jobs.crash_zone_centres(
        tight_spark, land(crashes=[*dense_points, make_crash("abroad", 43.0, -52.2)])
    )
    assert (assert_valid_zones(zones_df), zones_df.count()) == (20, 210)
    three_points = [make_crash(n, 41.1 + n % 3 / 10, -52.2) for n in range(30)]
    assert (
        assert_valid_zones(
            jobs.crash_zone_centres(tight_spark, land(crashes=three_points))
        )
        == 3
    )


def test_forecast_beats_seasonal_naive_baseline(spark, sample_dir):
    counts = count_by_borough_month(read_current_crashes(spark, sample_dir)).collect()
    actual = defaultdict(
        int, {(row.borough, f"{row.month:%Y-%m}"): row.n_crashes for row in counts}
    )
    forecast = jobs.monthly_crash_forecast(spark, sample_dir).collect()
    assert len(forecast) == 12 * len({row.borough for row in counts})
    assert all(row.n_actual == actual[row[:2]] for row in forecast)
    baseline_error = sum(
        abs(row.n_actual - actual[row.borough, row.crash_month.replace("2024", "2023")])
        for row in forecast
    )
    assert sum(abs(row.n_actual - row.n_forecast) for row in forecast) <= baseline_error


def test_forecast_excludes_missing_months_and_target_year_from_training(spark, land):
    months = [
        f"{year}-{month:02}"
        for year in (2018, 2019)
        for month in range(1, 13)
        if (year, month) != (2019, 4)
    ]
    crashes = [
        make_crash(n, crash_date=f"{month}-15")
        for n, month in enumerate(months * 3 + ["2020-01"] * 50)
    ]
    forecast = (
        jobs.monthly_crash_forecast(spark, land(crashes=crashes), year=2020)
        .orderBy("crash_month")
        .collect()
    )
    assert [row.n_forecast for row in forecast] == pytest.approx([3] * 12)
    assert [row.n_actual for row in forecast] == [50] + [0] * 11


@pytest.mark.parametrize("model", MODEL_JOBS)
def test_models_return_finite_values_for_dirty_input_and_no_rows_for_empty_input(
    tight_spark, land, model
):
    result_df = model(tight_spark, land(crashes=generate_dirty_tables()["crashes"]))
    numeric_rows = row_multiset(
        result_df,
        *(name for name, data_type in result_df.dtypes if data_type == "double"),
    )
    assert numeric_rows and all(
        math.isfinite(value) for row in numeric_rows for value in row
    )
    empty_df = model(tight_spark, land())
    assert (empty_df.dtypes, empty_df.collect()) == (result_df.dtypes, [])
