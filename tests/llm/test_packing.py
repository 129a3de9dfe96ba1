"""Packing: every id comes back once, and no cheaper cuts exist."""

from __future__ import annotations

import os

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from pitchlink.llm.packing import END_OF_DOCUMENT, choose_cuts, pack_documents, tail_lengths
from pitchlink.llm.subwords import default_tokenizer
from tests.llm.odd_documents import no_documents, odd_documents


def cost(cuts, penalties, size):
    """Padding and penalties of all sequences but the open last one."""
    return sum(size - (b - a) + penalties[b] for a, b in zip(cuts[:-2], cuts[1:-1]))


@settings(max_examples=300, deadline=None)
@given(st.lists(st.tuples(st.integers(1, 6), st.integers(0, 9)), min_size=1, max_size=9), st.integers(6, 12))
def test_cuts_are_the_cheapest(steps, size):
    places = np.cumsum([0, *(gap for gap, _ in steps)])
    penalties = dict(zip(places.tolist(), [0, *(penalty for _, penalty in steps)]))
    chosen = choose_cuts(places, np.array(list(penalties.values())), size)
    inner, best = places[1:-1].tolist(), None
    for mask in range(1 << len(inner)):
        cuts = [0, *(p for i, p in enumerate(inner) if mask >> i & 1), int(places[-1])]
        if all(b - a <= size for a, b in zip(cuts, cuts[1:])):
            total = cost(cuts, penalties, size)
            best = total if best is None else min(best, total)
    assert all(0 < b - a <= size for a, b in zip(chosen, chosen[1:])) and cost(chosen, penalties, size) == best


@given(st.integers(1, 4096))
def test_rest_is_split_into_unpadded_sequences_or_kept(length):
    lengths = tail_lengths(length, 4096)
    assert sum(lengths) == length and (len(lengths) == 1 or all(n & (n - 1) == 0 for n in lengths))


@pytest.mark.parametrize(("size", "padded"), [(4096, 0.02), (64, 0.2)])
def test_round_trip(spark, data_dir, size, padded):
    texts = [r[0] for r in spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet").select("text").limit(60).collect()]
    docs = odd_documents(spark, ["it's <|endoftext|> é ́x", *texts]).where("doc_id is not null").dropDuplicates(["doc_id"])
    pieces = pack_documents(docs, size=size).orderBy("doc_id", "start").collect()
    tokenizer = Tokenizer.from_file(default_tokenizer())
    ids: dict[int, list[int]] = {}
    for piece in pieces:
        own = ids.setdefault(piece["doc_id"], [])
        assert piece["start"] == len(own)
        own += np.frombuffer(piece["ids"], "<u4").tolist()
        assert piece["length"] == len(piece["ids"]) // 4
    for row in docs.collect():
        expected = [*tokenizer.encode(row["text"] or "", add_special_tokens=False).ids, END_OF_DOCUMENT]
        assert ids[row["doc_id"]] == expected
    sequences: dict[int, int] = {}
    for piece in sorted(pieces, key=lambda p: (p["sequence_id"], p["offset"])):
        assert piece["offset"] == sequences.get(piece["sequence_id"], 0)
        sequences[piece["sequence_id"]] = piece["offset"] + piece["length"]
    padding = sum(0 if n & (n - 1) == 0 else size - n for n in sequences.values())
    assert max(sequences.values()) <= size and padding < padded * sum(sequences.values())


def test_empty_table(spark):
    assert "TOKENIZER_DIR" in os.environ and pack_documents(no_documents(spark)).count() == 0
