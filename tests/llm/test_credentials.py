"""All credentials here are made up for the tests."""
import random
import re

import pytest

from squall.llm.credentials import checksum62, find_secrets, redact_secrets, scanner

PLAIN = {
    "assign": (re.compile(r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A),
               lambda m: len(m[2]) >= 8),
    "access": (re.compile(r"AKIA[A-Z0-9]+"), lambda m: len(m[0]) >= 16),
    "hex": (re.compile(r"[0-9a-f]+"), lambda m: len(m[0]) >= 32),
}


def by_full_search(text):
    """Every pattern tried at every position."""
    return {(kind, m.start(), m.end()) for kind, (pattern, valid) in PLAIN.items() for m in pattern.finditer(text) if valid(m)}


@pytest.mark.parametrize("seed", range(5))
def test_finds_what_a_full_search_finds(seed):
    rng, scan = random.Random(seed), scanner()
    parts = ["token", "TOKEN", "secretoken", "api_key", "apikey", "Password", "=", " : ", '"', "'", "abcdefgh", "é", "İ", "AKIA",
             "AKIAAKIA", "ABCDEFGH12345678", "0123456789abcdef", "f" * 40, "A" * 33, " ", "\n", "x", "ſecret=abcdefghi", "=" * 3]
    for _ in range(2000):
        text = "".join(rng.choice(parts) for _ in range(rng.randrange(14)))
        assert {s for s in scan(text) if s[0] != "checked"} == by_full_search(text), text


def test_a_token_counts_only_with_its_checksum():
    body = "a1B2c3D4e5F6g7H8i9J0k1L2m3N4o5"
    right, wrong = f"x ghp_{body}{checksum62(body)} y", f"x ghp_{body}aaaaaa y"
    assert scanner()(right) == [("checked", 2, 42)]
    assert scanner()(wrong) == []


def test_odd_rows_and_redaction(spark):
    text = "say token = '0123456789abcdef0123456789abcdef' now"
    docs = spark.createDataFrame([(1, None, "a"), (2, "", "b"), (3, text, "c"), (3, text, "c"), (4, "é" * 100_000 + text, "d")],
                                 "doc_id long, text string, secrets string")
    found = {r.doc_id: [tuple(s) for s in r.secrets] for r in find_secrets(docs).collect()}
    assert found == {1: [], 2: [], 3: [("assign", 4, 45), ("hex", 13, 45)], 4: [("assign", 100_004, 100_045), ("hex", 100_013, 100_045)]}
    clean = redact_secrets(docs)
    assert clean.columns == docs.columns
    assert sorted((r.doc_id, r.text) for r in clean.collect() if r.doc_id == 3) == [(3, "say [secret]' now")] * 2
    assert clean.where("doc_id = 1").first().text is None
    assert find_secrets(docs.limit(0)).count() == 0
