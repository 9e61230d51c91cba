"""The command line runs a job over a table folder and reports its row count."""

import tempfile

from tests.test_merges import mart
from tidemark.__main__ import main


def test_cli_runs_gold(spark, capsys):
    folder = mart(spark, [])
    wh = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    assert main(["gold", "--tables", folder, "--warehouse", f"{wh}/mart"]) == 0
    assert "gold: 0 rows" in capsys.readouterr().out
