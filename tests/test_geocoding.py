"""Tests for geocoding through a live resolver. The service, its responses and the API key are all fake."""

import json
import time
import uuid
from collections import Counter

import pytest
from pyspark.errors import PythonException

from roadledger import jobs
from roadledger.plans.geocoding import service
from roadledger.sources.geocoders import HostedModel, LiveResolver, RetryPolicy
from roadledger.sources.web import ConfigurationError, try_call
from tests.support import row_multiset, table

# Stubbed responses for successive attempts, keyed by the borough in the request.
RESPONSES_BY_ADDRESS = {
    "easy": [(200, "(1.5, 2.5)")],
    "busy": [(429, ""), (429, ""), (200, "(3, None)")],
    "jammed": [(429, "")] * 3 + [(200, "(5, 6)")],
    "broken": [(500, "(7, 8)")] * 2,
    "silent": [ConnectionError] * 2,
    "chatty": [(200, "Try (9, 9).")],
}


@pytest.fixture
def calls(tmp_path_factory):
    return tmp_path_factory.mktemp("calls")


@pytest.fixture
def ask(calls):
    def fake_geocoder(request_text):
        borough = request_text.split("borough: ")[1].split()[0]
        response = RESPONSES_BY_ADDRESS[borough][len(list(calls.glob(f"{borough}.*")))]
        (calls / f"{borough}.{uuid.uuid4().hex}").touch()
        if response is ConnectionError:
            raise ConnectionError
        return response

    return fake_geocoder


@pytest.fixture
def data_dir(land):
    crashes_without_coords = [
        {"collision_id": borough, "borough": borough}
        for borough in RESPONSES_BY_ADDRESS
    ]
    crash_with_coords = {
        "collision_id": "placed",
        "borough": "never asked",
        "latitude": "1",
        "longitude": "2",
    }
    return land(
        crashes=[
            *crashes_without_coords,
            {"collision_id": "twin", "borough": "easy"},
            crash_with_coords,
        ]
    )


def count_calls(calls):
    return Counter(call.stem for call in calls.iterdir())


def test_requests_are_deduplicated_retried_per_policy_and_cached(
    spark, data_dir, ask, calls, tmp_path
):
    resolver = LiveResolver(ask, connections=2, calls_per_minute=1e6)
    for _ in range(2):
        geocoded_df = jobs.fill_missing_coordinates(
            spark, data_dir, tmp_path, resolver=resolver, wait_seconds=0
        )
        assert {
            row.collision_id: (row.Lat_x_AI, row.Lon_y_AI)
            for row in geocoded_df.collect()
        } == {
            **dict.fromkeys(["easy", "twin"], (1.5, 2.5)),
            "busy": (3, None),
            **dict.fromkeys(
                ["jammed", "broken", "silent", "chatty", "placed"], (None, None)
            ),
        }
        assert count_calls(calls) == {
            "easy": 1,
            "busy": 3,
            "jammed": 3,
            "broken": 1,
            "silent": 1,
            "chatty": 1,
        }


def test_restart_after_failure_does_not_repeat_requests(spark, land, calls, tmp_path):
    data_dir = land(
        crashes=[{"collision_id": str(n), "zip_code": str(n)} for n in range(10)]
    )

    def run_job(fail_after=None):
        def fake_geocoder(request_text):
            if len(list(calls.iterdir())) == fail_after:
                raise ConfigurationError("power cut")
            (
                calls / f"{request_text.split('zip_code: ')[1][0]}.{uuid.uuid4().hex}"
            ).touch()
            return 200, "(1, 2)"

        resolver = LiveResolver(fake_geocoder, connections=1, calls_per_minute=1e6)
        return row_multiset(
            jobs.fill_missing_coordinates(spark, data_dir, tmp_path, resolver=resolver),
            "Lat_x_AI",
        )

    with pytest.raises(PythonException, match="power cut"):
        run_job(fail_after=8)
    assert run_job() == {(1,): 10}
    assert count_calls(calls) == dict.fromkeys("0123456789", 1)


def test_retry_failed_option_resends_failed_requests(
    spark, data_dir, ask, calls, tmp_path
):
    options = {
        "resolver": LiveResolver(ask, calls_per_minute=1e6),
        "wait_seconds": 0,
        "retry_failed": True,
    }
    for _ in range(2):
        geocoded_df = jobs.fill_missing_coordinates(
            spark, data_dir, tmp_path, **options
        )
    assert geocoded_df.filter("collision_id = 'jammed'").first().Lat_x_AI == 5
    assert count_calls(calls) == {
        "easy": 1,
        "busy": 3,
        "jammed": 4,
        "broken": 2,
        "silent": 2,
        "chatty": 1,
    }


def test_misconfigured_model_raises_configuration_error(spark):
    model_without_key = HostedModel("https://model.example", "small", "NO_SUCH_KEY")
    for model in (
        model_without_key,
        HostedModel("https://model.example", "small", send=lambda _: (401, "")),
    ):
        with pytest.raises(ConfigurationError):
            try_call(model, "where?")
    with pytest.raises(ConfigurationError):
        jobs.hosted_model_geocoding(spark, "unused", model="small")


def test_hosted_model_respects_quota_and_resumes_on_next_run(
    spark, data_dir, ask, calls, tmp_path, monkeypatch
):
    monkeypatch.setattr(service, "HostedModel", lambda *_: ask)
    options = {
        "endpoint": "https://model.example",
        "calls_per_minute": 1e6,
        "wait_seconds": 0,
    }

    first_run_df = jobs.hosted_model_geocoding(
        spark, data_dir, tmp_path, quota=3, **options
    )
    assert count_calls(calls) == {"easy": 1, "busy": 3, "jammed": 3}
    assert row_multiset(first_run_df, "Lat_x_AI") == {(1.5,): 2, (3,): 1, (None,): 4}

    second_run_df = jobs.hosted_model_geocoding(spark, data_dir, tmp_path, **options)
    assert count_calls(calls) == {
        "easy": 1,
        "busy": 3,
        "jammed": 4,
        "broken": 1,
        "silent": 1,
        "chatty": 1,
    }
    assert row_multiset(second_run_df, "Lat_x_AI") == {
        (1.5,): 2,
        (3,): 1,
        (5,): 1,
        (None,): 3,
    }


def test_dry_run_replays_recorded_responses(spark, sample_dir):
    dry_run_df = jobs.hosted_model_geocoding(spark, sample_dir)
    recorded_df = jobs.fill_missing_coordinates(spark, sample_dir).filter(
        "flag_orig_latlong_missing"
    )
    assert row_multiset(dry_run_df) == row_multiset(recorded_df, *dry_run_df.columns)


def test_resolver_throttles_calls_and_backs_off_when_rate_limited(spark):
    call_times = []

    def rate_limit_first_call(_):
        call_times.append(time.time())
        return (429, "") if len(call_times) == 1 else (200, json.dumps(call_times))

    requests_df = table(
        spark, "request_key string, request_text string", [("a", "a"), ("b", "b")]
    )
    responses_df = LiveResolver(
        rate_limit_first_call, connections=1, calls_per_minute=600
    )(requests_df, RetryPolicy(wait_seconds=0.3))
    first, second, third = max(
        (json.loads(row.reply_text) for row in responses_df.collect()), key=len
    )
    assert second - first >= 0.3 and third - second >= 0.1


def test_hosted_model_sends_request_as_chat_message(monkeypatch):
    def fake_endpoint(request):
        assert request.get_header("Authorization") == "Bearer made-up"
        payload = json.loads(request.data)
        echo = f"{payload['model']}: {payload['messages'][0]['content']}"
        return 200, json.dumps({"choices": [{"message": {"content": echo}}]})

    monkeypatch.setenv("MODEL_KEY", "made-up")
    assert HostedModel("https://model.example", "small", "MODEL_KEY", fake_endpoint)(
        "where?"
    ) == (200, "small: where?")
    assert HostedModel("https://model.example", "small", send=lambda _: (429, "later"))(
        "where?"
    ) == (429, "later")


def test_request_text_starts_with_instruction(spark, land):
    data_dir = land(crashes=[{"latitude": "0", "borough": "", "zip_code": "%s"}])
    assert jobs.geocoding_requests(
        spark, data_dir, instruction="Be 100% sure."
    ).first().request_text == (
        "Be 100% sure.\nInput:\nlatitude: 0\nlongitude: None\nborough: \nzip_code: %s\n"
        "on_street_name: None\noff_street_name: None\ncross_street_name: None\n"
    )
