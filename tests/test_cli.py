"""Tests that the CLI runs each job against a shared warehouse. Input files are synthetic."""

import shlex

import pytest
from tillmark import Warehouse
from tillmark.cli import main
from tillmark.queries.statements import statement

AS_OF_OPTION = "--as-of 2022-08-31T12:00"


@pytest.fixture
def run(spark, awkward_dir, tmp_path):
    def run_command(command_line):
        main(
            [
                *shlex.split(command_line),
                "--warehouse",
                f"{tmp_path}/warehouse",
                "--source",
                awkward_dir,
            ]
        )
        return Warehouse(spark, tmp_path / "warehouse")

    return run_command


def test_school_commands_end_to_end(run, tmp_path, capsys):
    (tmp_path / "peers").write_text("zoe 2001-01-01\n")
    review_events = [
        f"ann zoe K1_intro {status} 2023-03-21 9:00:00\n"
        for status in ("Start", "Success")
    ]
    (tmp_path / "reviews").write_text("".join(review_events))
    (tmp_path / "autotests").write_text("zoe K1_intro Start 9:30:00\n")
    run(f"load peers={tmp_path}/peers")
    run(f"reviews {tmp_path}/reviews")
    run(f"autotests {tmp_path}/autotests")
    run("ledger")
    run("xp")
    run(f"export peers {tmp_path}/export --format csv")
    warehouse = run("reports review_outcomes --today 2023-03-21")
    assert (
        warehouse["review_outcomes"].where("peer = 'zoe'").first()["outcome"]
        == "pending"
    )
    assert (
        warehouse["ledger"].where("checked_peer = 'zoe'").first()["points_amount"] == 1
    )
    assert f"{tmp_path}/export/peers.csv\n" in capsys.readouterr().out
