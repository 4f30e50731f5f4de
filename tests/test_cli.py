import csv
from datetime import date, datetime, timezone

import pytest

from scentlake import cli
from tests.support import day, snapshot, write_inputs


def test_every_job_is_listed_in_help_and_has_docstring(capsys):
    with pytest.raises(SystemExit):
        cli.main(["--help"])
    help_text = capsys.readouterr().out
    assert all(
        name in help_text and job.__doc__ for name, job in cli.discover_jobs().items()
    )


def test_passes_options_to_job_and_saves_result(spark, tmp_path):
    rows = [snapshot(n, on=n, votes_raw=str(10 * n)) for n in range(1, 10)]
    data_dir = write_inputs(tmp_path / "in", raw_community=rows)
    out_dir = str(tmp_path / "out")
    cli.main(
        [
            "rating_momentum",
            data_dir,
            "--as-of",
            "2026-01-08",
            "--days",
            "3",
            "--save-to",
            out_dir,
        ]
    )
    assert spark.read.parquet(out_dir).first()[2:5] == (day(5), date(2026, 1, 8), 30)


def test_as_of_date_defaults_to_today(spark, tmp_path):
    today = (datetime.now(timezone.utc).date() - day(0)).days
    rows = [
        snapshot(days_ago, on=today - days_ago, votes_raw=str(100 - days_ago))
        for days_ago in (1, 5, 90)
    ]
    cli.main(
        [
            "rating_momentum",
            write_inputs(tmp_path / "in", raw_community=rows),
            "--save-to",
            f"{tmp_path}/out",
        ]
    )
    assert spark.read.parquet(f"{tmp_path}/out").first()[2:5] == (
        day(today - 5),
        day(today - 1),
        4,
    )


def test_csv_output_serialises_arrays_as_json(spark, tmp_path):
    data_dir = write_inputs(
        tmp_path / "in",
        catalogue=[{"entry_id": 1, "name": "Brume Noire", "brand": "Norte"}],
    )
    cli.main(["match_targets", data_dir, "--save-to", str(tmp_path / "out"), "--csv"])
    (record,) = (
        row
        for path in tmp_path.glob("out/*.csv")
        for row in csv.DictReader(path.read_text().splitlines())
    )
    assert record["tokens"] == '["brume","noire"]'
