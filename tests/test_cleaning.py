from roadledger import jobs
from roadledger.functions.temporal import NIGHT_AND_MORNING
from tests.support import row_multiset, read_csv_rows

VALID_COORDINATES = {"latitude": "41.3", "longitude": "-52.2"}
CRASHES = [
    {
        "collision_id": "9",
        "crash_date": "2021-04-02",
        "crash_time": "15:00",
        "vehicle_type_code2": "Bus",
        **VALID_COORDINATES,
    },
    {
        "collision_id": "10",
        "crash_date": "2020-12-31",
        "latitude": "41.3",
        "longitude": "0",
    },
    {"collision_id": "9", "crash_date": "2019-01-01", "row_no": 70},
    {"collision_id": "10", "row_no": 80, **VALID_COORDINATES},
]


def read_csv_column(output_dir, column):
    return [row[column] for row in read_csv_rows(output_dir)]


def test_cleaning_accounts_for_every_row(spark, land, tmp_path):
    cleaned_df = jobs.clean_crashes_for_analysis(
        spark, land(crashes=CRASHES), tmp_path, day_parts=NIGHT_AND_MORNING
    )

    assert row_multiset(
        cleaned_df, "row_no", "hour_classification", "crash_time_fmat_12hr"
    ) == {(0, "Morning", "03:00 PM"): 1}
    assert list(read_csv_rows(tmp_path / "clean_crashes")[0]) == cleaned_df.columns[1:]
    assert read_csv_column(tmp_path / "clean_crashes", "combined_vehicle_types") == [
        '["Bus"]'
    ]
    assert read_csv_column(tmp_path / "raw_crashes", "row_index") == [
        "0",
        "1",
        "2",
        "3",
    ]
    assert read_csv_column(tmp_path / "crash_duplicates", "row_no") == [
        "1",
        "80",
        "0",
        "70",
    ]
    assert read_csv_column(tmp_path / "bad_coordinates", "row_no") == ["1"]
    assert read_csv_column(tmp_path / "monthly_counts", "crash_date_Month") == [
        "December",
        "April",
    ]
    assert read_csv_column(tmp_path / "key_report", "n_repeats") == ["2"]
    assert read_csv_column(tmp_path / "coordinate_report", "n_usable") == ["1"]


def test_clean_input_writes_no_duplicate_or_quarantine_output(spark, land, tmp_path):
    jobs.clean_crashes_for_analysis(spark, land(crashes=CRASHES[:1]), tmp_path)
    assert not {"crash_duplicates", "bad_coordinates"} & {
        output.name for output in tmp_path.iterdir()
    }


def test_duplicate_log_appends_but_returns_only_current_run(spark, land, tmp_path):
    for n_runs in (1, 2):
        assert (
            jobs.crash_duplicate_log(spark, land(crashes=CRASHES), tmp_path).count()
            == 4
        )
        assert len(read_csv_rows(tmp_path / "crash_duplicate_log")) == 4 * n_runs


def test_empty_vehicle_audit_writes_header(spark, land, tmp_path):
    audit_df = jobs.vehicle_duplicate_audit(spark, land(vehicles=[{}]), tmp_path)
    assert [part.read_text() for part in tmp_path.rglob("part-*.csv")] == [
        ",".join(audit_df.columns) + "\n"
    ]
