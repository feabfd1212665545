import pyarrow.parquet as pq
import pytest

from spendscope.llm import __main__ as command_line
from tests.llm.corpus import read_table_rows


@pytest.fixture
def run(spark, sample_dir, tmp_path, monkeypatch):
    monkeypatch.setattr(command_line, "build_session", lambda name: spark)
    options = ["--source-dir", sample_dir, "--save-to", str(tmp_path / "result")]
    return lambda command: command_line.main([command, *options])


def test_command_saves_full_result(run, sample_dir, tmp_path):
    run("chat_transcripts")
    n_turns = pq.read_table(tmp_path / "result")["n_turns"].to_pylist()
    assert sum(n_turns) == len(read_table_rows(sample_dir, "conversations", "turn"))


def test_missing_env_var_exits_with_clear_error(run, monkeypatch, capsys):
    monkeypatch.delenv("TOKENIZER_DIR", raising=False)
    with pytest.raises(SystemExit, match="1"):
        run("bpe_round_trip")
    assert "Set TOKENIZER_DIR" in capsys.readouterr().err
