"""Tests for streaming jobs with late-arriving corrections, failures and restarts."""

import pytest
from pyspark.errors import StreamingQueryException

from roadledger.datasets import CRASHES, DATASETS, VEHICLES
from roadledger.operators.columns import union_all
from roadledger.sources.landed import build_landed_schema, read_dataset, read_responses
from roadledger.streaming.corrections import (
    CoordinateRouting,
    CrashUpsert,
    MonthlyCounts,
)
from roadledger.streaming.duplicates import DuplicateAudit, VehicleDedup
from roadledger.streaming.ingest import FeedIngest
from roadledger.streaming.linking import PartyLinking
from tests.support import row_multiset, make_response

VALID_COORDINATES = {"latitude": "1", "longitude": "2"}


@pytest.fixture
def deliver(spark, land, tmp_path):
    """Append rows to the stream source directories and process them with a new job resumed from its checkpoint."""

    def run_job(job_type, datasets=(CRASHES,), **tables):
        data_dir, streams = land(**tables), []
        for dataset in datasets:
            read_dataset(spark, data_dir, dataset).write.parquet(
                f"{tmp_path}/{dataset.name}", mode="append"
            )
            streams.append(
                spark.readStream.schema(build_landed_schema(dataset)).parquet(
                    f"{tmp_path}/{dataset.name}"
                )
            )
        job = job_type(spark, f"{tmp_path}/job")
        job.start(*streams).awaitTermination()
        return job

    return run_job


def version(row_no, **values):
    return {"collision_id": "1", "row_no": row_no, **values}


def test_upsert_ignores_late_arriving_older_version(deliver):
    deliver(CrashUpsert, crashes=[version(5, borough="new")])
    assert row_multiset(
        deliver(CrashUpsert, crashes=[version(2, borough="old")]).table.read(),
        "borough",
    ) == {("new",): 1}
    assert row_multiset(
        deliver(CrashUpsert, crashes=[version(9)]).table.read(), "borough"
    ) == {(None,): 1}


def test_job_with_trigger_interval_keeps_running(spark, land, tmp_path):
    source_dir = tmp_path / "inbox"
    source_dir.mkdir()
    job = CrashUpsert(spark, f"{tmp_path}/job")
    query = job.start(
        spark.readStream.schema(build_landed_schema(CRASHES)).parquet(str(source_dir)),
        every="100 milliseconds",
    )
    try:
        for row_no in (1, 2):
            read_dataset(spark, land(crashes=[version(row_no)]), CRASHES).write.parquet(
                str(source_dir), mode="append"
            )
            # Wait twice: the first call can return after a poll that started before the write.
            query.processAllAvailable()
            query.processAllAvailable()
            assert row_multiset(job.table.read(), "row_no") == {(row_no,): 1}
    finally:
        query.stop()


def test_corrections_move_crash_between_monthly_totals(deliver):
    def ingest_and_get_totals(row_no, crash_date, injured):
        job = deliver(
            MonthlyCounts,
            crashes=[
                version(
                    row_no, crash_date=crash_date, number_of_persons_injured=injured
                )
            ],
        )
        return list(row_multiset(job.totals()))

    assert ingest_and_get_totals(1, "2020-01-05", "2") == [("2020-01", "January", 1, 2)]
    assert ingest_and_get_totals(5, "2014-04-05", "3") == [("2014-04", "April", 1, 3)]
    assert ingest_and_get_totals(3, "2020-01-05", "9") == [("2014-04", "April", 1, 3)]
    assert ingest_and_get_totals(7, "unknown", "1") == []


def test_corrections_move_crash_between_usable_and_quarantine_tables(deliver):
    def ingest_and_get_routing(crash):
        tables = deliver(CoordinateRouting, crashes=[crash]).tables()
        return [
            (name, row.row_no, row.ever_bad)
            for name, df in tables.items()
            for row in df.collect()
        ]

    assert ingest_and_get_routing(version(1, **VALID_COORDINATES)) == [
        ("usable", 1, False)
    ]
    assert ingest_and_get_routing(version(4)) == [("quarantine", 4, True)]
    assert ingest_and_get_routing(version(2, **VALID_COORDINATES)) == [
        ("quarantine", 4, True)
    ]
    assert ingest_and_get_routing(version(6, **VALID_COORDINATES)) == [
        ("usable", 6, True)
    ]


def test_person_link_requires_vehicle_and_crash_and_reflects_corrections(deliver):
    def ingest_and_get_links(**tables):
        return list(
            row_multiset(
                deliver(PartyLinking, DATASETS, **tables).linked.read(),
                "vehicle_row_no",
                "crash_row_no",
            ).elements()
        )

    assert ingest_and_get_links(persons=[version(1, vehicle_id="v")]) == []
    assert ingest_and_get_links(vehicles=[version(8, unique_id="v")]) == []
    assert ingest_and_get_links(crashes=[version(3), version(2)]) == [(8, 3)]
    assert ingest_and_get_links(
        vehicles=[version(4, unique_id="v"), version(9, unique_id="v")]
    ) == [(4, 3)]
    assert ingest_and_get_links(crashes=[version(6)]) == [(4, 6)]


def test_backfill_rerun_ingests_new_rows_but_rejects_changed_history(
    spark, land, tmp_path
):
    job = CrashUpsert(spark, str(tmp_path))

    def backfill(*row_nos):
        job.backfill(
            read_dataset(spark, land(crashes=map(version, row_nos)), CRASHES),
            by="row_no",
            min_deliveries=1,
        )
        return row_multiset(job.table.read(), "row_no")

    assert backfill(1, 5) == {(5,): 1}
    assert backfill(1, 5, 8) == {(8,): 1}
    with pytest.raises(ValueError, match="have changed"):
        backfill(1, 3, 5, 8)


def test_backfill_batches_are_balanced_and_bounded_despite_outlier(
    spark, land, tmp_path
):
    crashes = [{"collision_id": str(n), "row_no": n} for n in [*range(99), 2**50]]
    job = CrashUpsert(spark, str(tmp_path))
    job.backfill(
        read_dataset(spark, land(crashes=crashes), CRASHES), by="row_no", batch_rows=25
    )
    changes = job.table.changes
    assert [changes.read([batch_id]).count() for batch_id in changes.batches()] == [
        25
    ] * 4


def test_state_store_uses_session_shuffle_partitions_for_small_input(
    spark, land, tmp_path
):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", 11)
    crashes_df = read_dataset(session, land(crashes=[version(1)]), CRASHES)
    DuplicateAudit(session, str(tmp_path)).backfill(crashes_df, by="page_no")
    assert len(list(tmp_path.glob("progress/state/0/[0-9]*"))) == 11


@pytest.mark.parametrize(
    ("job_type", "datasets"), [(MonthlyCounts, [CRASHES]), (PartyLinking, DATASETS)]
)
def test_single_crash_batch_reads_one_bucket(deliver, buckets_read, job_type, datasets):
    rows = [
        {"collision_id": str(n), "unique_id": "v", "vehicle_id": "v"} for n in range(50)
    ]
    deliver(job_type, datasets, crashes=rows, vehicles=rows, persons=rows)
    buckets_read.clear()
    deliver(job_type, datasets, crashes=[version(99)])
    assert len(buckets_read) == 1


def make_reader(*datasets):
    return lambda spark, data_dir: [
        read_dataset(spark, data_dir, dataset) for dataset in datasets
    ]


# Each case is (job class, input reader, ordering column, output reader, expected output after three one-row batches).
RESTART_CASES = [
    (
        CrashUpsert,
        make_reader(CRASHES),
        "row_no",
        lambda job: row_multiset(job.table.read(), "row_no"),
        {(2,): 1},
    ),
    (
        MonthlyCounts,
        make_reader(CRASHES),
        "row_no",
        lambda job: row_multiset(job.totals()),
        {("2020-03", "March", 1, 0): 1},
    ),
    (
        CoordinateRouting,
        make_reader(CRASHES),
        "row_no",
        lambda job: row_multiset(
            union_all(job.tables().values()), "row_no", "destination"
        ),
        {(2, "quarantine"): 1},
    ),
    (
        DuplicateAudit,
        make_reader(CRASHES),
        "page_no",
        lambda job: row_multiset(job.log.read(), "row_no", "first_page_no"),
        {(1, 0): 1, (2, 0): 1},
    ),
    (
        VehicleDedup,
        make_reader(VEHICLES),
        "row_no",
        lambda job: [
            row_multiset(log.read(), "row_no") for log in (job.vehicles, job.audit)
        ],
        [{(0,): 1}, {(1,): 1, (2,): 1}],
    ),
    (
        PartyLinking,
        make_reader(*DATASETS),
        "row_no",
        lambda job: row_multiset(job.linked.read(), "vehicle_row_no", "crash_row_no"),
        {(0, 2): 3},
    ),
    (
        FeedIngest,
        lambda spark, data_dir: [read_responses(spark, data_dir)],
        "fetch_id",
        lambda job: [
            row_multiset(log.read(), "fetch_id")
            for log in (job.tables["crashes"], job.rejects)
        ],
        [{(1,): 2}, {(2,): 1}],
    ),
]


@pytest.mark.parametrize(
    ("job_type", "read", "by", "output", "expected"),
    RESTART_CASES,
    ids=[case[0].__name__ for case in RESTART_CASES],
)
def test_batch_replay_after_failure_is_idempotent(
    spark, land, tmp_path, job_type, read, by, output, expected
):
    class FailingJob(job_type):
        def apply_batch(self, batch_df, batch_id):
            super().apply_batch(batch_df, batch_id)
            if batch_id == 1:
                raise RuntimeError("power cut")

    rows = [
        version(
            n, page_no=n, crash_date=f"2020-0{n + 1}-01", unique_id="v", vehicle_id="v"
        )
        for n in range(3)
    ]
    responses = [
        make_response([]),
        make_response([{}, {}]),
        make_response("down", status=503),
    ]
    input_dfs = read(
        spark, land(crashes=rows, vehicles=rows, persons=rows, feed_pages=responses)
    )
    with pytest.raises(StreamingQueryException, match="power cut"):
        FailingJob(spark, str(tmp_path)).backfill(*input_dfs, by=by)
    resumed_job = job_type(spark, str(tmp_path))
    resumed_job.backfill(*input_dfs, by=by)
    assert output(resumed_job) == expected
