"""Secret spans against plain regular expressions over whole texts. All credentials are made up."""

from __future__ import annotations

import re

from hypothesis import given, settings
from hypothesis import strategies as st

from pitchlink.llm.secret_scan import BASE_KINDS, checksum, find_secrets, keyword_automaton, redact_secrets, secret_spans
from tests.llm.odd_documents import no_documents, odd_documents

ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII
)
AUTOMATON = keyword_automaton()
PIECES = ["password", "Secret", "toKEN", "api_key", "apikey", "=", ": ", "'", '"', " ", "AKIA", "ABCD1234", "abcdef0123456789", "İ", "é", "g", "\n", "short"]


def plain(text):
    spans = [("assign", *m.span()) for m in ASSIGN.finditer(text) if len(m[2]) >= 8]
    spans += [("access", *m.span()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 16]
    spans += [("hex", *m.span()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 32]
    return sorted(spans, key=lambda s: (s[1], BASE_KINDS.index(s[0])))


@settings(max_examples=500, deadline=None)
@given(st.lists(st.sampled_from(PIECES), max_size=25).map("".join))
def test_base_spans_equal_plain_expressions(text):
    assert [s for s in secret_spans(text, AUTOMATON) if s[0] in BASE_KINDS] == plain(text)


def test_vendor_tokens_need_their_checksum():
    body = "a1B2c3D4e5F6g7H8i9J0k1L2m3N4o5"
    good, bad = f"ghp_{body}{checksum(body)}", f"ghp_{body}000000"
    assert secret_spans(f"x {good} y", AUTOMATON) == [("github", 2, 2 + len(good))]
    assert secret_spans(f"npm_{good[4:]}", AUTOMATON)[0][0] == "npm"
    assert secret_spans(f"x {bad} y", AUTOMATON) == []


def test_redaction_keeps_rows_and_columns(spark):
    docs = odd_documents(spark, ["my password = hunter22hunter and more", "é token: 'abcdef0123456789abcdef0123456789ab'", "fine"])
    redacted = redact_secrets(docs)
    texts = [r["text"] for r in redacted.collect()]
    assert redacted.columns == docs.columns and len(texts) == docs.count()
    assert texts[:4] == ["my [secret] and more", "é [secret]'", "fine", None]
    assert all(not found for (found,) in redacted.select(find_secrets(redacted["text"])).collect())
    assert redact_secrets(no_documents(spark)).count() == 0
