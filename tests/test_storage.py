"""Tests for CSV I/O, batch tables, catalog tables and the shared checkpoint folder."""

import os
import random
import re
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import java_method, lit

from roadledger.session import temporary_settings
from roadledger.sources.batches import BatchLog
from roadledger.sources.buckets import GroupedTable, KeyedTable
from roadledger.sources.database import Database, TableExistsError
from roadledger.sources.files import (
    append_csv_log,
    read_csv,
    write_csv,
    write_csv_if_nonempty,
)
from roadledger.workspace import (
    checkpoint,
    resolve_output_folder,
    get_shared_folder,
    stage,
    run_concurrently,
)
from tests.support import row_multiset, read_csv_rows, table

KEY_VALUE_SCHEMA = "key string, value int"


def test_csv_round_trips_arbitrary_text(spark, tmp_path):
    rng = random.Random(6)
    tokens = [
        '"',
        ",",
        "\\",
        "\n",
        "\r",
        "\r\n",
        " ",
        "\t",
        "#",
        "\x00",
        "é",
        "\N{BUS}",
        "NULL",
        "007",
    ]
    text_rows = [
        tuple("".join(rng.choices(tokens, k=rng.randint(1, 4))) for _ in "ab")
        for _ in range(3000)
    ]
    df = table(
        spark, "a string, b string", [*text_rows, ("x" * 100_000, "long"), ("", None)]
    )
    write_csv(df, str(tmp_path / "out"))
    assert row_multiset(read_csv(spark, str(tmp_path / "out"))) == row_multiset(
        df.replace("", None)
    )
    assert sorted(
        tuple(row.values()) for row in read_csv_rows(tmp_path / "out")
    ) == sorted(row_multiset(df.fillna("")).elements())


def test_csv_serializes_arrays_as_json(spark, tmp_path):
    write_csv(
        spark.range(1).selectExpr("array('a, b', 'c') AS list"), str(tmp_path / "out")
    )
    assert read_csv_rows(tmp_path / "out") == [{"list": '["a, b","c"]'}]


def test_write_csv_if_nonempty_skips_empty_output_but_clears_stale_rows(
    spark, tmp_path
):
    path = tmp_path / "findings"
    write_csv_if_nonempty(spark.range(0), str(path))
    assert not path.exists()
    write_csv_if_nonempty(spark.range(2), str(path))
    assert len(read_csv_rows(path)) == 2
    write_csv_if_nonempty(spark.range(0), str(path))
    assert read_csv_rows(path) == []


@pytest.mark.parametrize("name", ["out", "out/notes.txt", "out/particulars.txt"])
def test_write_csv_does_not_overwrite_unrelated_files(spark, tmp_path, name):
    unrelated_file = tmp_path / name
    unrelated_file.parent.mkdir(exist_ok=True)
    unrelated_file.write_text("keep me")
    with pytest.raises(FileExistsError):
        write_csv(spark.range(1), str(tmp_path / "out"))
    assert unrelated_file.read_text() == "keep me"


def test_append_csv_log_preserves_previous_runs(spark, tmp_path):
    append_csv_log(spark.range(2), str(tmp_path))
    append_csv_log(spark.range(3), str(tmp_path))
    assert sorted(row_multiset(read_csv(spark, str(tmp_path)), "run_id").values()) == [
        2,
        3,
    ]


def test_batch_commit_is_idempotent_and_atomic(spark, tmp_path):
    log = BatchLog(spark, str(tmp_path), "id bigint")
    assert log.read().collect() == []
    log.commit(0, spark.range(2))
    log.commit(0, spark.range(5))
    with pytest.raises(PySparkException, match="lost"):
        log.commit(
            1, spark.range(100).selectExpr("if(id = 99, raise_error('lost'), id) AS id")
        )
    assert (log.batches(), log.read().count()) == ([0], 2)
    log.commit(log.next_batch(), spark.range(3))
    assert (log.batches(), log.read().count()) == ([0, 1], 5)


@pytest.mark.parametrize(
    ("kind", "rows_per_key"), [(KeyedTable, 1), (GroupedTable, 30)]
)
def test_batches_upsert_by_key_before_and_after_compaction(
    tight_spark, tmp_path, kind, rows_per_key
):
    bucketed_table = kind(
        tight_spark,
        str(tmp_path),
        KEY_VALUE_SCHEMA,
        ["key"],
        buckets=1,
        compact_every=3,
    )
    expected_states, state = [], {}
    for batch_id, keys in enumerate(
        [["a", "b", None], ["a", "c"], [None, "a"], [], ["b"]]
    ):
        state = state | dict.fromkeys(keys, batch_id)
        expected_states.append(dict.fromkeys(state.items(), rows_per_key))
        bucketed_table.commit(
            batch_id,
            table(
                tight_spark,
                KEY_VALUE_SCHEMA,
                [(key, batch_id) for key in keys] * rows_per_key,
            ),
        )
    assert bucketed_table.snapshots.batches() == [2]
    assert [
        row_multiset(bucketed_table.read(as_of=batch_id)) for batch_id in range(5)
    ] == expected_states


def test_single_key_batch_reads_and_rewrites_only_its_bucket(spark, tmp_path):
    def extract_buckets(paths):
        return {re.search(r"bucket=\d+", str(path))[0] for path in paths}

    initial_df = table(spark, KEY_VALUE_SCHEMA, [(str(n), 0) for n in range(99)])
    KeyedTable(spark, str(tmp_path), KEY_VALUE_SCHEMA, ["key"], buckets=5).commit(
        0, initial_df
    )
    keyed_table = KeyedTable(
        spark, str(tmp_path), KEY_VALUE_SCHEMA, ["key"], compact_every=3
    )
    for batch_id in (1, 2, 3):
        keyed_table.commit(batch_id, table(spark, KEY_VALUE_SCHEMA, [("7", batch_id)]))
    matched_df = keyed_table.read(only=table(spark, "key string", [("7",)]))
    assert row_multiset(matched_df) == {("7", 3): 1} and row_multiset(
        keyed_table.read(), "value"
    ) == {(0,): 98, (3,): 1}
    assert keyed_table.snapshots.batches() == [2] and len(matched_df.inputFiles()) == 2
    assert extract_buckets(matched_df.inputFiles()) == extract_buckets(
        tmp_path.glob("*/*/batch=[123]/bucket=*")
    )
    assert (
        len(extract_buckets(matched_df.inputFiles())),
        len(extract_buckets(keyed_table.read().inputFiles())),
    ) == (1, 5)


def test_partially_written_batch_is_not_visible(spark, tmp_path):
    keyed_table = KeyedTable(spark, str(tmp_path), KEY_VALUE_SCHEMA, ["key"])
    keyed_table.commit(0, table(spark, KEY_VALUE_SCHEMA, [("a", 0)]))
    ((_, bucket),) = keyed_table.changes.parts([0])
    table(spark, KEY_VALUE_SCHEMA, [("a", -1)]).write.parquet(
        f"{keyed_table.changes.path}/batch=1/bucket={bucket}"
    )
    assert row_multiset(keyed_table.read()) == {("a", 0): 1}
    keyed_table.commit(1, table(spark, KEY_VALUE_SCHEMA, [("a", 1)]))
    assert row_multiset(keyed_table.read()) == {("a", 1): 1}


def test_database_creates_lists_writes_and_reopens_tables(spark, tmp_path):
    database = Database(spark, os.path.relpath(tmp_path / "it's here"))
    df = table(spark, KEY_VALUE_SCHEMA, [("a", 1), (None, None)])
    database.create_table("pairs", df.schema)
    with pytest.raises(TableExistsError):
        database.reopen().create_table("pairs", df.schema)
    assert (database.tables(), database.has_table("others")) == (["pairs"], False)

    sql_injection_row = ("x'); DROP TABLE pairs; -- ? :a ${env:HOME} \\", 2)
    database.insert_values("pairs", [sql_injection_row, (None, 3)])
    database.append("pairs", df.select("value", "key"))
    assert row_multiset(database.reopen().table("pairs")) == {
        sql_injection_row: 1,
        (None, 3): 1,
        ("a", 1): 1,
        (None, None): 1,
    }
    database.replace("pairs", df)
    assert row_multiset(database.table("pairs")) == row_multiset(df)


def test_intermediate_results_are_written_to_shared_folder(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert resolve_output_folder(spark).startswith(
        checkpoint_dir
    ) and resolve_output_folder(spark) != resolve_output_folder(spark)
    assert all(checkpoint_dir in file for file in stage(spark.range(3)).inputFiles())
    checkpointed_df = checkpoint(
        spark.range(3).select(java_method(lit("java.util.UUID"), lit("randomUUID")))
    )
    assert row_multiset(checkpointed_df) == row_multiset(checkpointed_df)


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=spark_context, conf={}))


def test_run_concurrently_preserves_order_and_propagates_errors(spark):
    assert run_concurrently(spark, spark.range(2).count, spark.range(5).count) == [2, 5]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, spark.range(2).count, lambda: 1 / 0)


def test_temporary_settings_are_reverted_on_exit(spark):
    settings = {"spark.sql.shuffle.partitions": "3", "spark.roadledger.unset": "x"}
    with temporary_settings(spark, settings):
        assert [spark.conf.get(key) for key in settings] == ["3", "x"]
    assert [spark.conf.get(key, None) for key in settings] == ["8", None]
