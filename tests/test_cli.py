import pytest

from roadledger import cli, jobs
from tests.support import row_multiset, read_csv_rows


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)


def test_lists_every_job_with_description(capsys):
    cli.main([])
    listed_jobs = [
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    ]
    assert [name for name, _ in listed_jobs] == jobs.__all__


def test_job_writes_output_and_prints_result(land, tmp_path, capsys):
    cli.main(
        [
            "monthly_crash_counts",
            "--data",
            land(crashes=[{"crash_date": "2020-04-01"}]),
            "--output",
            str(tmp_path),
        ]
    )
    assert "April" in capsys.readouterr().out
    assert len(read_csv_rows(tmp_path / "monthly_counts")) == 1


def test_passes_parameters_to_job_and_saves_result(spark, land, tmp_path):
    data_dir = land(movies=[{"year": year} for year in (1975, 1983, 1982)])
    cli.main(
        [
            "newest_movies",
            "--data",
            data_dir,
            "--set",
            "skip=1",
            "--set",
            "size=1",
            "--save",
            f"{tmp_path}/result",
        ]
    )
    assert row_multiset(spark.read.parquet(f"{tmp_path}/result")) == {
        (2, None, 1982): 1
    }


@pytest.mark.parametrize(
    ("arguments", "complaint"),
    [
        (["no_such_job"], "there is no job"),
        (["newest_movies"], "--data is required"),
        (
            ["newest_movies", "--data", "x", "--set", "colour=red"],
            "it takes: size, skip",
        ),
        (["newest_movies", "--data", "x", "--set", "size"], "NAME=VALUE"),
    ],
)
def test_invalid_arguments_exit_with_error_message(capsys, arguments, complaint):
    with pytest.raises(SystemExit):
        cli.main(arguments)
    assert complaint in capsys.readouterr().err
