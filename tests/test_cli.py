"""The command-line runner lists every job with its summary and runs one."""

from vaxlake import __main__ as cli


def test_list_names_every_job(capsys):
    assert cli.main(["--list"]) == 0
    out = capsys.readouterr().out.splitlines()
    names = {line.split()[0] for line in out}
    assert {"child_master", "publish_all", "pull_session", "stream_change_capture"} <= names
    assert all(len(line.split()) > 1 for line in out)


def test_runs_a_job(spark, sf001, capsys):
    assert cli.main(["vaccine_master", sf001, "--show", "3"]) == 0
    assert "vaccine_dosage" in capsys.readouterr().out
