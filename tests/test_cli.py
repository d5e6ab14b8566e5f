"""End-to-end CLI tests, from data generation to reporting."""

import pytest

from churnsift import session
from churnsift.cli import main
from churnsift.jobs.catalog import get_all_jobs
from churnsift.plans.report import SECTIONS

pytestmark = pytest.mark.usefixtures("spark")


def test_generate_run_report_and_query(spark, tmp_path, capsys):
    data, target, output = (str(tmp_path / name) for name in ("data", "run", "output"))
    main(["generate", "--data", data, "--customers", "200", "--transactions", "3000"])
    main(["run", "full_run", "--data", data, "--target", target])
    main(["report", "--target", target])
    stdout = capsys.readouterr().out
    assert all(section.title in stdout for section in SECTIONS)
    assert "DUPLICATE transaction_ids: 300 rows" in stdout and "1. Customers" in stdout

    statement = "SELECT DISTINCT plan, :n + 1 AS next FROM customers WHERE plan = :plan"
    query_args = ["--arg", "plan=Pro", "--arg", "n=1"]
    main(["sql", statement, "--target", target, "--output", output, *query_args])
    assert spark.read.parquet(output).collect() == [("Pro", 2)]


def test_passes_settings_and_options_to_job(worked_dir, capsys):
    overrides = ["--as-of", "2021-02-01", "--option", "k=1"]
    main(["run", "longest_tenure", "--data", worked_dir, *overrides])
    stdout = capsys.readouterr().out
    assert " 31|" in stdout and "C8" not in stdout


def test_lists_all_jobs(capsys):
    main(["list"])
    stdout = capsys.readouterr().out
    assert all(f"  {name} " in stdout for name in get_all_jobs())


@pytest.mark.parametrize(
    ("command", "complaint"),
    [
        ("run nothing --data {}", "no job called nothing"),
        ("run churn_by_plan --data {} --target elsewhere", "takes no target"),
        ("run churn_by_plan --data {} --iqr-multiplier -1", "must not be negative"),
        ("run churn_by_plan --data {}/nowhere", "does not exist"),
        ("generate --data {}", "already holds raw tables"),
        ("report --target {}", "no completed output"),
    ],
)
def test_invalid_command_exits_with_error_message(
    worked_dir, capsys, command, complaint
):
    with pytest.raises(SystemExit):
        main([arg.format(worked_dir) for arg in command.split()])
    assert complaint in capsys.readouterr().err


@pytest.mark.parametrize(
    ("size", "chosen", "expected"),
    [
        (10**6, None, "200"),
        (2**40, None, "8192"),
        (10**14, None, "100000"),
        (2**40, "8", "8"),
    ],
)
def test_shuffle_partitions_scale_with_input_size(
    spark, monkeypatch, size, chosen, expected
):
    monkeypatch.setattr(session, "size_in_bytes", lambda *_: size)
    new_session = spark.newSession()
    new_session.conf.unset(session.SHUFFLE_PARTITIONS)
    if chosen:
        new_session.conf.set(session.SHUFFLE_PARTITIONS, chosen)
    session.tune_shuffle_partitions(new_session, "anywhere")
    assert new_session.conf.get(session.SHUFFLE_PARTITIONS) == expected
