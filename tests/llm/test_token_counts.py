"""Token counts of chunked texts equal those of whole texts."""

from __future__ import annotations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from pitchlink.llm import queries
from pitchlink.llm.token_counts import TokenCounter, byte_tokenizer_path, count_tokens
from tests.llm.odd_documents import no_documents, odd_documents

PIECES = ["a", "the", " word", " ", "  ", "\n\n", "\t ", "'re", "'", "é", "中文", "😀", "1234", "...", "<|endoftext|>", "<|end", " ", "x" * 90, " " * 70]


@pytest.fixture(scope="module")
def whole():
    tokenizer = Tokenizer.from_file(byte_tokenizer_path())
    return lambda text: len(tokenizer.encode(text or "", add_special_tokens=False))


@pytest.fixture(scope="module")
def small_chunks():
    return TokenCounter(byte_tokenizer_path(), chunk=120, overlap=40)


@settings(max_examples=400, deadline=None)
@given(st.lists(st.sampled_from(PIECES), min_size=20, max_size=150))
def test_chunks_count_as_the_whole_text(whole, small_chunks, pieces):
    text = "".join(pieces)
    assert small_chunks.count([text, "short"]) == [whole(text), 1]


@pytest.mark.parametrize("text", ["a" * 5000, " " * 5000 + "<|endoftext|>", "é" * 3000 + " end", "'re" * 900, "<|endoftext|>" * 99])
def test_overlap_widens_in_long_words(whole, small_chunks, text):
    assert small_chunks.count_long(text) == whole(text)


def test_odd_documents(spark, whole):
    docs = odd_documents(spark, ["it's <|endoftext|> é ́x", "one two " * 20_000])
    counted = docs.select("text", count_tokens(docs["text"]).alias("n")).collect()
    assert len(counted) == docs.count() and all(row["n"] == whole(row["text"]) for row in counted)
    empty = no_documents(spark)
    assert empty.select(count_tokens(empty["text"])).count() == 0


def test_document_token_counts(spark, data_dir, whole):
    source = f"{data_dir}/sf0.001"
    texts = {row["doc_id"]: row["text"] or "" for row in spark.read.parquet(f"{source}/documents.parquet").collect()}
    counted = queries.document_token_counts(spark, source)
    assert counted.dtypes == [("doc_id", "bigint"), ("n_bytes", "bigint"), ("n_tokens", "bigint"), ("over_limit", "boolean")]
    rows = {row["doc_id"]: tuple(row)[1:] for row in counted.collect()}
    assert rows == {i: (len(t.encode()), whole(t), whole(t) > 1024) for i, t in texts.items()}
