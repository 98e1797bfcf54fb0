"""Tests for the ETL jobs: joins, outputs, input validation and rerun behaviour."""

import csv
import gzip
import json
import re
from collections import Counter

import pytest

from roadledger import jobs
from roadledger.datasets import CRASHES, PERSONS, VEHICLES
from roadledger.operators.duplicates import DuplicateKeyError
from roadledger.plans.etl.imports import look_up_imported_collision, split_export
from roadledger.plans.etl.refresh import StoredWideTable, upsert_crashes
from roadledger.plans.etl.transforms import prepare_vehicles
from roadledger.plans.etl.wide import WideJoin
from roadledger.sources.buckets import KeyedTable
from roadledger.sources.database import TableExistsError
from roadledger.sources.landed import read_dataset, read_responses
from tests.support import row_multiset, read_csv_rows, make_response

# Crash ID -> (vehicle IDs, vehicle IDs referenced by its persons). Crash 7 has no row in the crashes table.
PARTIES = {
    "1": (["10", "11"], ["10", "10"]),
    "2": (["20"], ["20", None]),
    "3": ([], [None, " "]),
    "4": ([], []),
    "5": (["50", "50"], ["50"]),
    "6": (["60"], ["99", " 60"]),
    "7": (["70"], ["70"]),
}
TABLES = {
    "crashes": [{"collision_id": crash_id} for crash_id in "1234566"],
    "vehicles": [
        {"collision_id": crash_id, "unique_id": vehicle_id}
        for crash_id, (ids, _) in PARTIES.items()
        for vehicle_id in ids
    ],
    "persons": [
        {"collision_id": crash_id, "vehicle_id": vehicle_id}
        for crash_id, (_, ids) in PARTIES.items()
        for vehicle_id in ids
    ],
}
WIDE_KEYS = {
    ("1_10", "1_10"): 2,
    ("1_11", None): 1,
    ("2_20", "2_20"): 1,
    ("3_NULL", "3_NULL"): 2,
    ("4_NULL", None): 1,
    ("5_50", "5_50"): 1,
    ("6_60", None): 1,
}
FEED = [
    *(
        make_response(records, dataset=name, limit=50)
        for name, records in TABLES.items()
    ),
    make_response([], offset=50, limit=50),
    make_response("down", dataset="persons", offset=50, status=503),
    make_response([], dataset="weather"),
]


def sizes(output_dir):
    return {output.name: len(read_csv_rows(output)) for output in output_dir.iterdir()}


def test_wide_table_join_and_unmatched_child_rows(spark, land, tmp_path):
    data_dir = land(**TABLES)
    wide_df = jobs.wide_collision_table(spark, data_dir, tmp_path)
    assert row_multiset(wide_df, "merge_key_vehicle", "merge_key_person") == WIDE_KEYS
    assert sizes(tmp_path) == {"crash_vehicles": 7, "collisions": 9}
    assert (
        list(read_csv_rows(tmp_path / "collisions")[0]) == wide_df.columns
        and len(wide_df.columns) == 60
    )
    assert row_multiset(
        jobs.unmatched_children(spark, data_dir), "table_name", "collision_id", "reason"
    ) == {
        ("vehicles", "7", "no_crash"): 1,
        ("persons", "7", "no_crash"): 1,
        ("persons", "2", "no_vehicle_id"): 1,
        ("persons", "6", "unknown_vehicle"): 2,
    }


def test_etl_rerun_overwrites_tables_and_appends_to_log(spark, land, tmp_path):
    data_dir = land(feed_pages=FEED)
    for _ in range(2):
        wide_df = jobs.collision_etl_from_feed(spark, data_dir, tmp_path)
    assert row_multiset(wide_df, "merge_key_vehicle", "merge_key_person") == WIDE_KEYS
    assert sizes(tmp_path) == {
        "rejected_responses": 2,
        "incomplete_pulls": 2,
        "fetched_duplicate_crashes": 4,
        "vehicle_duplicates": 2,
        "transformed_crashes": 6,
        "transformed_vehicles": 6,
        "transformed_persons": 10,
        "crash_vehicles": 7,
        "collisions": 9,
    }


@pytest.mark.parametrize(
    "job",
    [
        jobs.wide_collision_table,
        jobs.collision_etl_from_feed,
        jobs.incremental_wide_refresh,
    ],
)
def test_two_missing_vehicle_ids_in_one_crash_raise_duplicate_key_error(
    spark, land, tmp_path, job
):
    tables = {
        "crashes": [{"collision_id": "1"}],
        "vehicles": [{"collision_id": "1"}, {"collision_id": "1", "unique_id": ""}],
    }
    data_dir = land(
        **tables,
        feed_pages=[
            make_response(records, dataset=name) for name, records in tables.items()
        ],
    )
    with pytest.raises(DuplicateKeyError, match="1_NULL"):
        job(spark, data_dir, tmp_path)
    assert not (tmp_path / "collisions").exists()


def test_null_crash_ids_join_only_with_match_null_ids(spark, land):
    data_dir = land(
        crashes=[{}], vehicles=[{"unique_id": "1"}], persons=[{"vehicle_id": "1"}]
    )
    for match_null_ids, expected_keys in (
        (False, ("nan_NULL", None)),
        (True, ("nan_1", "nan_1")),
    ):
        wide_df = jobs.wide_collision_table(
            spark, data_dir, match_null_ids=match_null_ids
        )
        assert row_multiset(wide_df, "merge_key_vehicle", "merge_key_person") == {
            expected_keys: 1
        }


def test_duplicate_crash_fails_vehicle_join(spark, land):
    data_dir = land(**TABLES)
    vehicles_df = prepare_vehicles(read_dataset(spark, data_dir, VEHICLES))
    with pytest.raises(DuplicateKeyError, match="'6'"):
        WideJoin().add_vehicles(read_dataset(spark, data_dir, CRASHES), vehicles_df)


def test_strict_cardinality_check_reports_duplicate_key(spark, land):
    assert jobs.join_cardinality_violations(
        spark, land(crashes=[{"collision_id": "1"}]), strict=True
    ).isEmpty()
    with pytest.raises(DuplicateKeyError, match="'6' is held by 2 rows of crashes"):
        jobs.join_cardinality_violations(spark, land(**TABLES), strict=True)


def test_transforms_write_tables_without_row_numbers(spark, land, tmp_path):
    data_dir = land(**TABLES)
    for job in (
        jobs.transform_crashes,
        jobs.transform_vehicles,
        jobs.transform_persons,
    ):
        job(spark, data_dir, tmp_path)
    column_counts = {
        output.name: len(read_csv_rows(output)[0])
        for output in tmp_path.glob("transformed_*")
    }
    assert column_counts == {
        "transformed_crashes": 19,
        "transformed_vehicles": 23,
        "transformed_persons": 19,
    }
    assert sorted(
        row["kept"] for row in read_csv_rows(tmp_path / "vehicle_duplicates")
    ) == ["false", "true"]


def test_transform_crashes_raises_on_missing_column(spark, land, tmp_path):
    read_dataset(spark, land(**TABLES), CRASHES).drop("location").write.parquet(
        f"{tmp_path}/crashes.parquet"
    )
    with pytest.raises(ValueError, match="location"):
        jobs.transform_crashes(spark, str(tmp_path))


def test_extracts_single_crash_from_export(spark, land, tmp_path):
    extract_df = jobs.find_collision_in_export(
        spark, land(**TABLES), tmp_path, collision_id=3
    )
    assert row_multiset(extract_df, "collision_id", "vehicle_id_person") == {
        ("3", None): 1,
        ("3", " "): 1,
    }
    assert sizes(tmp_path) == {"collisions": 9, "collision_extract": 2}


def test_ingest_is_idempotent_and_empty_table_keeps_schema(spark, land, tmp_path):
    data_dir = land(
        feed_pages=[response for response in FEED if response["dataset"] != "persons"]
    )
    for _ in range(2):
        assert row_multiset(
            jobs.ingest_all_feeds(spark, data_dir, tmp_path), "dataset"
        ) == {("crashes",): 6, ("vehicles",): 7}
    assert spark.read.parquet(f"{tmp_path}/persons").columns == [
        "fetch_id",
        "record_pos",
        *PERSONS.columns,
    ]
    assert [
        row["reason"] for row in read_csv_rows(tmp_path / "rejected_responses")
    ] == ["unknown_dataset"]


def test_snapshot_has_column_for_every_observed_field(spark, land, tmp_path):
    pages = [
        make_response([{"outside": 1}]),
        make_response([{"a.b": 1, "borough": "X"}, {"Borough": True}], offset=2),
    ]
    jobs.feed_window_snapshot(
        spark, land(feed_pages=pages), tmp_path, start=2, length=2
    )
    non_empty_fields = [
        {name: value for name, value in row.items() if value}
        for row in read_csv_rows(tmp_path / "feed_snapshot")
    ]
    assert non_empty_fields == [
        {"pull_id": "1", "row_index": "0", "borough": "X", "a.b": "1"},
        {"pull_id": "1", "row_index": "1", "Borough": "true"},
    ]


def test_many_unknown_fields_get_distinct_columns(spark, land, tmp_path):
    fields = {f"f{n:04}": str(n) for n in range(1000)}
    conflicting_fields = {"pull_id": "a", "pull_id_": "b", "row_index": "c"}
    jobs.feed_window_snapshot(
        spark, land(feed_pages=[make_response([fields | conflicting_fields])]), tmp_path
    )
    (row,) = read_csv_rows(tmp_path / "feed_snapshot")
    renamed_fields = {
        "pull_id": "1",
        "row_index": "0",
        "pull_id_": "a",
        "pull_id__": "b",
        "row_index_": "c",
    }
    assert row == dict.fromkeys(CRASHES.columns, "") | fields | renamed_fields


def test_cleaning_preserves_unknown_fields_and_can_rerun_from_snapshot(
    spark, land, tmp_path
):
    unknown_fields = {
        "Borough": "x",
        "a.b": "",
        "fetch_id": "mine",
        "Lat_x": "1",
        "": "nameless",
        "none": None,
    }
    valid_fields = {"latitude": "1", "longitude": "2", "crash_date": "03/08/2019"}
    records = [
        {"collision_id": "", **valid_fields, **unknown_fields},
        valid_fields,
        {"collision_id": "", "late": 1},
        {"collision_id": "2"},
    ]
    data_dir = land(feed_pages=[make_response(records)])
    options = {"date_formats": ["MM/dd/yyyy"]}
    cleaned_rows = sorted(
        jobs.clean_feed_with_open_schema(spark, data_dir, tmp_path, **options).collect()
    )
    assert [row.extra_fields for row in cleaned_rows] == [
        ["=nameless", "Borough=x", "Lat_x=1", "a.b=", "fetch_id=mine"],
        [],
    ]
    assert sizes(tmp_path) == {
        **{"raw_snapshot": 4, "duplicate_crashes": 2, "monthly_counts": 1},
        **{"bad_coordinates": 1, "clean_crashes": 2},
    }
    assert (
        len(read_csv_rows(tmp_path / "clean_crashes")[0])
        == 26 + len(unknown_fields) + 1
    )
    rerun_df = jobs.clean_feed_with_open_schema(
        spark, "unused", snapshot=f"{tmp_path}/raw_snapshot", **options
    )
    assert sorted(rerun_df.collect()) == cleaned_rows


def test_search_and_import_leave_existing_export_unchanged(spark, land, tmp_path):
    crashes = [
        *TABLES["crashes"],
        {"collision_id": "", "borough": "empty"},
        {"borough": "null"},
    ]
    jobs.wide_collision_table(spark, land(**TABLES | {"crashes": crashes}), tmp_path)
    export_dir = tmp_path / "collisions"
    files_before = sorted(export_dir.iterdir())

    assert (
        jobs.find_collision_in_export(
            spark, "unused", collision_id=1, export=str(export_dir)
        ).count()
        == 3
    )
    imported_df = jobs.import_collision_export(
        spark, "unused", tmp_path, export=str(export_dir)
    )
    assert row_multiset(imported_df, "table_name") == {
        ("crashes",): 8,
        ("vehicles",): 5,
        ("persons",): 6,
    }
    row_counts = {
        name: df.count()
        for name, df in look_up_imported_collision(spark, str(tmp_path), "1").items()
    }
    assert (
        row_counts == {"crashes": 1, "vehicles": 2, "persons": 2}
        and sorted(export_dir.iterdir()) == files_before
    )
    with pytest.raises(ValueError, match="60 columns"):
        jobs.find_collision_in_export(
            spark, "unused", export=f"{tmp_path}/crash_vehicles"
        )


def test_wide_table_avoids_unnecessary_shuffles(spark, land, tmp_path):
    session = spark.newSession()
    new_shuffle_id = spark.sparkContext._jsc.sc().newShuffleId
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    first_id = new_shuffle_id() + 1
    jobs.wide_collision_table(session, land(**TABLES), tmp_path).collect()
    row_shuffles = 5
    key_shuffles = 3
    sample_shuffles = 1
    count_shuffles = 2
    assert (
        new_shuffle_id() - first_id
        == row_shuffles + key_shuffles + sample_shuffles + count_shuffles
    )


def test_refresh_distinguishes_null_id_from_nan_string(spark, land):
    crashes = [{}, {"collision_id": "nan"}]
    wide_df = jobs.incremental_wide_refresh(
        spark, land(crashes=crashes, feed_pages=[make_response(crashes)])
    )
    assert row_multiset(wide_df, "collision_id") == {(None,): 1, ("nan",): 1}


def test_single_crash_update_reads_and_writes_one_bucket(
    spark, land, buckets_read, tmp_path
):
    data_dir = land(
        **TABLES, feed_pages=[make_response([{"collision_id": "1", "borough": "new"}])]
    )
    wide_table = StoredWideTable(spark, data_dir, str(tmp_path))
    wide_table.apply(read_responses(spark, data_dir))
    assert (
        len(buckets_read)
        == len(wide_table.table.changes.parts([1]))
        == 1
        < len(wide_table.table.changes.parts([0]))
    )

    buckets_read.clear()
    crashes_df = (
        read_dataset(spark, data_dir, CRASHES).select(*CRASHES.columns).distinct()
    )
    crash_table = KeyedTable(
        spark, f"{tmp_path}/crashes", CRASHES.schema, ["collision_id"]
    )
    crash_table.commit(0, crashes_df)
    upsert_crashes(crash_table, crashes_df.filter("collision_id = '1'").fillna("new"))
    assert (
        len(buckets_read)
        == len(crash_table.changes.parts([1]))
        == 1
        < len(crash_table.changes.parts([0]))
    )


def test_upsert_is_idempotent(spark, land, tmp_path):
    existing = [
        {"collision_id": crash_id, "borough": "old"}
        for crash_id in ("kept", "same", "emptied")
    ]
    updates = [
        {"collision_id": "same", "borough": "old"},
        {"collision_id": "emptied"},
        {"borough": "new"},
    ]
    data_dir = land(crashes=existing, feed_pages=[make_response(updates)])
    expected_rows = [("kept", "old"), ("same", "old"), ("emptied", None), (None, "new")]
    for change_kinds in (
        ["untouched", "unchanged", "updated", "inserted"],
        ["untouched", *["unchanged"] * 3],
    ):
        merged = row_multiset(
            jobs.upsert_feed_into_crashes(spark, data_dir, tmp_path),
            "collision_id",
            "borough",
            "change_kind",
        )
        assert merged == {
            (*row, kind): 1 for row, kind in zip(expected_rows, change_kinds)
        }


def test_refresh_joins_orphans_to_late_arriving_crashes_and_skips_processed_pages(
    spark, land, tmp_path
):
    initial_tables = {
        "crashes": [{"collision_id": "1"}],
        "vehicles": [{"collision_id": "2", "unique_id": "20"}],
    }
    initial_pages = [
        make_response(
            [{"collision_id": "2", "vehicle_id": "20", "unique_id": "p"}],
            dataset="persons",
        )
    ]
    all_pages = [
        *initial_pages,
        make_response([{"collision_id": "2"}]),
        make_response([{"collision_id": "1", "unique_id": "10"}], dataset="vehicles"),
    ]

    def run_refresh(pages):
        wide_df = jobs.incremental_wide_refresh(
            spark, land(**initial_tables, feed_pages=pages), tmp_path
        )
        return row_multiset(wide_df, "collision_id", "unique_id", "unique_id_person")

    assert run_refresh(initial_pages) == {("1", None, None): 1}
    assert (
        run_refresh(all_pages)
        == run_refresh(all_pages)
        == {("1", "10", None): 1, ("2", "20", "p"): 1}
    )


def test_database_load_is_idempotent(spark, land, tmp_path):
    for _ in range(2):
        loaded_df = jobs.load_collision_database(spark, land(**TABLES), tmp_path)
        assert row_multiset(loaded_df, "table_name") == {
            ("crashes",): 6,
            ("vehicles",): 6,
            ("persons",): 10,
        }
    assert (
        dict(spark.read.parquet(f"{tmp_path}/database/crashes").dtypes)[
            "number_of_cyclist_killed"
        ]
        == "int"
    )


def test_movie_table_load_raises_if_table_exists(spark, land, tmp_path):
    data_dir = land(movies=[{"title": "B"}])
    loaded_df = jobs.movie_table_load(
        spark, data_dir, tmp_path, first_rows=[("A", 1, 2.0)]
    )
    assert row_multiset(loaded_df) == {(1, "B", None, None): 1, (2, "A", 1, 2.0): 1}
    with pytest.raises(TableExistsError):
        jobs.movie_table_load(spark, data_dir, tmp_path)


def test_documents_are_written_as_json_lines(spark, land, tmp_path):
    jobs.crash_documents(spark, land(**TABLES), tmp_path)
    lines = [
        line
        for part in tmp_path.rglob("part-*.json")
        for line in part.read_text().splitlines()
    ]
    documents = {
        document["collision_id"]: document for document in map(json.loads, lines)
    }
    assert len(lines) == 6 and documents["4"]["vehicle_list"] == []
    assert documents["2"]["vehicle_list"] == [
        {"unique_id": "20", "vehicle_type": None, "n_persons": 1}
    ]


def test_stratified_sample_includes_all_child_rows(spark, land, tmp_path):
    sample = jobs.stratified_crash_sample(
        spark, land(**TABLES), tmp_path, per_borough=4
    ).collect()
    assert [row.sample_weight for row in sample] == [1.5] * 4
    assert sizes(tmp_path) == {
        "sample_crashes": 4,
        "sample_vehicles": sum(len(PARTIES[row.collision_id][0]) for row in sample),
        "sample_persons": sum(len(PARTIES[row.collision_id][1]) for row in sample),
    }


def test_join_and_bucketing_share_one_shuffle_per_dataset(spark, land, capsys):
    data_dir = land(
        **TABLES | {"crashes": [{"collision_id": str(n)} for n in range(200)]}
    )
    raw_dfs = (
        read_dataset(spark, data_dir, dataset)
        for dataset in (CRASHES, VEHICLES, PERSONS)
    )
    n_buckets = spark.sparkContext.defaultParallelism + 1
    wide_df = WideJoin(buckets=n_buckets).from_raw(*raw_dfs)
    wide_df.explain()
    assert capsys.readouterr().out.count("Exchange") == 3
    partition_bucket_pairs = row_multiset(
        wide_df.selectExpr(
            "spark_partition_id()", f"pmod(hash(collision_id), {n_buckets})"
        )
    )
    assert len(partition_bucket_pairs) == len(
        {bucket for _, bucket in partition_bucket_pairs}
    )


def test_import_packs_crash_and_vehicle_string_columns_before_shuffle(
    spark, land, capsys
):
    tables = split_export(jobs.wide_collision_table(spark, land(**TABLES)))
    for name in ("crashes", "vehicles"):
        tables[name].explain("formatted")
        (exchange_input,) = re.findall(
            r"\) Exchange\nInput (.*)", capsys.readouterr().out
        )
        string_columns = {
            column for column, dtype in tables[name].dtypes if dtype == "string"
        }
        assert set(re.findall(r"(\w+)#", exchange_input)) & string_columns <= {
            "collision_id"
        }


@pytest.fixture
def gzip_spark(spark):
    """Return a session with a row threshold low enough that even small exports are gzip-compressed."""
    session = spark.newSession()
    session.conf.set("spark.roadledger.plainExportRows", 5)
    return session


def test_large_exports_are_compressed_and_complete(gzip_spark, land, tmp_path):
    jobs.wide_collision_table(gzip_spark, land(**TABLES), tmp_path)

    def read_gzip_csv(name):
        texts = (
            gzip.decompress(part.read_bytes()).decode()
            for part in (tmp_path / name).glob("part-*")
        )
        return [row for text in texts for row in csv.DictReader(text.splitlines())]

    assert len(read_gzip_csv("crash_vehicles")) == 7
    keys = Counter(
        (row["merge_key_vehicle"], row["merge_key_person"] or None)
        for row in read_gzip_csv("collisions")
    )
    assert keys == WIDE_KEYS


def test_compressed_export_profile_matches_uncompressed(
    spark, gzip_spark, land, tmp_path
):
    data_dir = land(**TABLES)
    profile = row_multiset(
        jobs.collision_export_profile(gzip_spark, data_dir, tmp_path)
    )
    assert {part.suffix for part in tmp_path.glob("collisions/part-*")} == {".gz"}
    assert len(profile) == 60 and profile == row_multiset(
        jobs.collision_export_profile(spark, data_dir)
    )


def test_extract_from_compressed_export_preserves_line_breaks(
    gzip_spark, land, tmp_path
):
    street = 'Caf\N{LATIN SMALL LETTER E WITH ACUTE} "A",\r\nrear \\ yard\n'
    data_dir = land(
        **TABLES
        | {
            "crashes": [
                {"collision_id": "1", "on_street_name": street},
                {"collision_id": "2"},
            ]
        }
    )
    extract_df = jobs.find_collision_in_export(
        gzip_spark, data_dir, tmp_path, collision_id=1
    )
    assert {part.suffix for part in tmp_path.glob("collisions/part-*")} == {".gz"}
    assert row_multiset(extract_df, "on_street_name") == {(street,): 3}
    assert [
        row["on_street_name"] for row in read_csv_rows(tmp_path / "collision_extract")
    ] == [street] * 3
