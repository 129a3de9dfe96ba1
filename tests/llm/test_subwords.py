"""Subword ids of words, and how often they are worked out."""

from __future__ import annotations

import pyarrow as pa
from tokenizers import Tokenizer

from pitchlink.llm.subwords import SubwordEncoder, default_tokenizer
from pitchlink.llm.words import split_words


def test_letters_are_encoded_once_whatever_their_case_and_punctuation(monkeypatch):
    encoder, encoded = SubwordEncoder(default_tokenizer()), []
    letters = encoder._letters
    monkeypatch.setattr(encoder, "_letters", lambda word: encoded.append(word) or letters(word))
    texts = ["The cat, the CAT. (the) cat?!", "", "don't ÉTÉ été; Ÿ ÿ a-b 12. ẞ ß -- İ"]
    tokenizer = Tokenizer.from_file(default_tokenizer())
    for _ in range(2):
        words = split_words(pa.array(texts))
        ids, ends = encoder.encode(words)
        found = [ids[a:b].tolist() for a, b in zip(ends[words.offsets[:-1]], ends[words.offsets[1:]])]
        assert found == [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert len(encoded) == len(set(encoded)) and {"the", "cat", "été"} <= set(encoded)
