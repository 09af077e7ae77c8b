"""Tests for the command-line interface."""

import pytest

from tallyfold.cli import main
from tallyfold.sources.stored_table import StoredTable


def test_list_describes_queries_but_not_their_inputs(capsys):
    main(["list"])
    descriptions = dict(
        row.split(maxsplit=1) for row in capsys.readouterr().out.splitlines()
    )
    assert (
        descriptions["revenue_by_country"]
        == "The revenue of valid invoices by country."
    )
    assert "goods" not in descriptions and "read_table" not in descriptions


@pytest.mark.parametrize("choice", ['symbols=["N9", "N1"]', "symbols=N9"])
def test_run_passes_parameters_and_stores_the_result(
    spark, awkward_data, tmp_path, capsys, choice
):
    path_args = ["--data", awkward_data, "--output", str(tmp_path)]
    main(
        [
            "run",
            "price_history",
            *path_args,
            "--set",
            choice,
            "--set",
            "start=2019-01-08",
        ]
    )
    assert "2019-01-09" in capsys.readouterr().out
    assert StoredTable(spark, f"{tmp_path}/results/price_history").read().count() == 2


def test_job_tables_are_not_written_twice(spark, awkward_data, tmp_path):
    main(["run", "clean_line_store", "--data", awkward_data, "--output", str(tmp_path)])
    assert [path.name for path in tmp_path.iterdir()] == ["lines"]


@pytest.mark.parametrize(
    "arguments, message",
    [
        (["nothing"], "there is no query 'nothing'"),
        (["line_profile", "--set", "seed=1"], "unexpected keyword argument 'seed'"),
        (["line_profile", "--set", "seed"], "expected NAME=VALUE"),
    ],
)
def test_invalid_arguments_exit_with_error_message(capsys, arguments, message):
    with pytest.raises(SystemExit):
        main(["run", *arguments, "--data", "unused"])
    assert message in capsys.readouterr().err
