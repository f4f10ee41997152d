"""Tests for the corpus job CLI. The credential in the documents is fake."""

import pytest

from lakeferry.llm import __main__ as command_line
from lakeferry.llm.secrets import RULES, SecretLedger
from tests.llm.samples import stored
from tests.support import to_multiset, collect_multiset


def test_help_lists_all_jobs(capsys):
    with pytest.raises(SystemExit):
        command_line.main(["--help"])
    help_text = capsys.readouterr().out
    assert all(job.__name__.replace("_", "-") in help_text for job in command_line.JOBS)


def test_incremental_secret_scan_adds_only_new_text_to_ledger(
    spark, texts, tmp_path, monkeypatch, any_scale
):
    monkeypatch.setattr(command_line, "build_session", lambda name: spark)
    ledger_path = str(tmp_path / "ledger")
    secret_text = "password=madeup12345"
    for day, docs in enumerate([texts("old", secret_text), texts(secret_text, "new")]):
        input_path = stored(tmp_path / f"day{day}", documents=docs)
        output_path = f"{tmp_path}/found{day}"
        command_line.main(
            ["secret-spans", input_path, output_path, "--ledger-path", ledger_path]
        )
    assert collect_multiset(
        spark.read.parquet(output_path), "doc_id", "n_assign"
    ) == to_multiset((0, 1), (1, 0))
    assert SecretLedger(spark, ledger_path).entries().count() == 3 * len(RULES)
