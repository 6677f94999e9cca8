"""The command line lists every job and runs one."""

from tidemark.__main__ import main


def test_runs_a_job(spark, data_root, capsys):
    assert main(["validate_checkpoint_keys", f"{data_root}/sf0.001", "--show", "3"]) == 0
    assert "row_count" in capsys.readouterr().out
