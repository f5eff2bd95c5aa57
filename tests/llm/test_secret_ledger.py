"""Tests for secret scanning and redaction. All credentials are fake."""

import random
import re
from dataclasses import replace

import pytest

from shadowsift.llm.secret_ledger import GENERIC_RULES, SecretRule, SecretLedger
from shadowsift.sources.folders import Folder
from shadowsift.sources.local import create_local_df
from tests.llm.brute_force import scan_generic_secrets
from tests.llm.corpora import make_documents_df, prose
from tests.support import assert_rows_equal, get_executed_plan

FRAGMENTS = ["password", "Token", "API_KEY", "ſecret", "=", " : ", '"', "'", " ", "\n"]
FRAGMENTS += ["AKIA", "ABCDEF12", "0123abcd" * 2, "x", "😀", "é"]
HISTORY_SCHEMA = "path string, revision int, text string"


def test_generic_findings_match_reference_regexes(spark):
    rng = random.Random(0)
    texts = ["".join(rng.choices(FRAGMENTS, k=60)) for _ in range(300)]
    texts += [
        None,
        "",
        "secret=token : abcdefghij",
        f"{prose(100_000, 0)} " + "passwd=12345678 " * 3000,
    ]
    rows = [*enumerate(texts), *[(0, texts[0])] * 150, (None, "AKIA" + "A" * 12)]
    docs_df = make_documents_df(spark, rows)
    scanned_df = SecretLedger(spark, rules=GENERIC_RULES).scan(docs_df)
    assert_rows_equal(
        scanned_df.select("doc_id", "findings"),
        [(doc_id, scan_generic_secrets(text)) for doc_id, text in rows],
    )
    assert_rows_equal(scanned_df.drop("findings"), docs_df.drop("findings"))


def test_incremental_scan_processes_only_new_blobs_and_changed_rules(spark, output):
    secret_text = "token=12345678"
    clean_text = "nothing"
    new_text = "token=1234"
    history = [
        ("a", 1, secret_text),
        ("a", 2, clean_text),
        ("copy of a", 1, secret_text),
    ]
    SecretLedger(spark, output, GENERIC_RULES).scan(
        create_local_df(spark, history, HISTORY_SCHEMA)
    )
    updated_df = create_local_df(
        spark, [*history, ("a", 3, secret_text), ("b", 1, new_text)], HISTORY_SCHEMA
    )
    assert_rows_equal(
        SecretLedger(spark, output, GENERIC_RULES).unseen(updated_df).select("text"),
        [(new_text,)],
    )

    strict_ledger = SecretLedger(
        spark, output, [replace(GENERIC_RULES[0], min_length=4), *GENERIC_RULES[1:]]
    )
    assert_rows_equal(
        strict_ledger.unseen(updated_df).selectExpr("text", "size(versions)"),
        [(secret_text, 1), (clean_text, 1), (new_text, 3)],
    )
    full_match = [("assign", 0, 14)]
    expected = [
        ("a", 1, full_match),
        ("a", 2, []),
        ("copy of a", 1, full_match),
        ("a", 3, full_match),
        ("b", 1, [("assign", 0, 10)]),
    ]
    for _ in range(2):
        assert_rows_equal(strict_ledger.scan(updated_df).drop("text"), expected)
        assert strict_ledger.records().count() == 5


def test_interrupted_scan_commits_no_records(spark, output, monkeypatch):
    ledger = SecretLedger(spark, output)
    original_write = Folder.write

    def crash_after_writing(*args):
        original_write(*args)
        raise InterruptedError

    monkeypatch.setattr(Folder, "write", crash_after_writing)
    with pytest.raises(InterruptedError):
        ledger.scan(make_documents_df(spark, {1: "text"}))
    assert ledger.records().isEmpty()


def test_redacts_overlapping_findings_and_known_formats(spark):
    expected_by_input = {
        f"😀 token={'ab' * 20}x and AKIA{'Q' * 16}": "😀 # and #",
        f"AKIA{'Q' * 16}{'f' * 32} é": "# é",
        "-----BEGIN RSA PRIVATE KEY-----\nbm90IGEga2V5\n-----END RSA PRIVATE KEY-----\n": "#\n",
        f"db://admin:not-real@host ghp_{'Z' * 36} eyJ{'h' * 9}.eyJ{'p' * 9}.{'s' * 20}": "db#host # #",
        "no password at https://example.com:8080/a@b": "no password at https://example.com:8080/a@b",
        "": "",
        None: None,
    }
    redacted_df = SecretLedger(spark).redact(
        make_documents_df(spark, dict(enumerate(expected_by_input))), marker="#"
    )
    assert_rows_equal(
        redacted_df,
        make_documents_df(spark, dict(enumerate(expected_by_input.values()))),
    )


def test_no_python_runs_on_executors(spark, monkeypatch):
    plans, original_write = [], Folder.write
    monkeypatch.setattr(
        Folder,
        "write",
        lambda self, name, df: plans.append(get_executed_plan(df))
        or original_write(self, name, df),
    )
    plans.append(
        get_executed_plan(
            SecretLedger(spark, rules=[SecretRule("x", "x+")]).redact(
                make_documents_df(spark, {1: "axb"})
            )
        )
    )
    assert len(plans) == 2 and not re.search("Python|Arrow|Pandas|RDD", "".join(plans))
