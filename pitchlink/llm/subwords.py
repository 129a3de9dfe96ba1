"""Subword ids of texts, worked out once per distinct word."""

from __future__ import annotations

import os
import re
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from pitchlink.llm.words import Words, ragged_take

#: Distinct words, without punctuation after them, whose ids a worker remembers.
REMEMBERED_WORDS = 500_000
#: Letters with punctuation after them, which tokenizers split in two. An apostrophe may bind.
PLAIN = r"""^(?P<letters>[A-Za-zÀ-ÖØ-öø-ÿ]+)(?P<marks>[!"#$%&()*+,./:;<=>?@\[\]\\^_`{|}~-]*)$"""
LETTERS = re.compile("[a-zß-öø-ÿ]+")


def default_tokenizer() -> str:
    """Path of the lower-casing word tokenizer in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


# Byte-level tokenizers write each byte as a character: printable ones as themselves, the others as
# the characters from 256 on.
PRINTABLE = {*range(33, 127), *range(161, 173), *range(174, 256)}
BYTE_CHARACTERS = {byte: 256 + n for n, byte in enumerate(sorted(set(range(256)) - PRINTABLE))}


class SubwordEncoder:
    """Encodes texts that were split at ASCII white space.

    The tokenizer must be byte-level, drop white space, lower-case letters and never join characters across white
    space or from letters to punctuation; then the ids of a text are those of its words in a row, and
    those of a plain word are the ones of its letters and of its punctuation.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # the cores are busy with other tasks
        self.tokenizer = Tokenizer.from_file(path)
        self._forget()

    def _forget(self) -> None:
        self.places: dict[str, int] = {}
        self.ids = np.zeros(0, np.int32)
        self.offsets = np.zeros(1, np.int64)

    def _encode(self, parts: list[str]) -> list[list[int]]:
        plain = [LETTERS.fullmatch(part) for part in parts]
        others = [part for part, match in zip(parts, plain) if not match]
        rest = iter(self.tokenizer.encode_batch_fast(others, add_special_tokens=False))
        return [self._letters(part) if match else next(rest).ids for part, match in zip(parts, plain)]

    def _letters(self, letters: str) -> list[int]:
        """Ids of a lower-case word straight from the merge rules, as nothing is left to normalise or split."""
        written = letters if letters.isascii() else letters.encode().decode("latin-1").translate(BYTE_CHARACTERS)
        return [token.id for token in self.tokenizer.model.tokenize(written)]

    def _places(self, parts: pa.Array) -> np.ndarray:
        """Where the ids of each part are remembered; those of new parts are worked out first."""
        encoded, known = parts.dictionary_encode(), len(self.places)
        distinct = encoded.dictionary.to_numpy(zero_copy_only=False).tolist()
        places = np.array([self.places.setdefault(part, len(self.places)) for part in distinct], np.int64)
        new = np.flatnonzero(places >= known)
        if len(new):
            found = self._encode([distinct[i] for i in new])
            self.ids = np.concatenate([self.ids, np.fromiter(chain.from_iterable(found), np.int32)])
            ends = self.offsets[-1] + np.cumsum([len(ids) for ids in found], dtype=np.int64)
            self.offsets = np.concatenate([self.offsets, ends])
        return places[encoded.indices.to_numpy()]

    def encode_words(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of the words in a row, and the offset of each word in them.

        Words that differ in capitals or in the punctuation after them share the ids of their letters.
        """
        if len(self.places) > REMEMBERED_WORDS:
            self._forget()
        split = pc.extract_regex(words, PLAIN)
        letters = pc.coalesce(pc.utf8_lower(pc.struct_field(split, "letters")), words)
        marks = pc.fill_null(pc.struct_field(split, "marks"), "")
        places = np.stack([self._places(letters), self._places(marks)], axis=1).ravel()
        ids, ends = ragged_take(self.ids, self.offsets, places)
        return ids, np.concatenate([[0], ends[1::2]])

    def encode(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in a row, and the offset of each word in them; that of text ``i`` is the one
        of its first word, ``words.offsets[i]``."""
        ids, offsets = self.encode_words(words.distinct)
        flat, ends = ragged_take(ids, offsets, words.codes)
        return flat, np.concatenate([[0], ends])


@lru_cache(maxsize=1)
def subword_encoder(path: str) -> SubwordEncoder:
    """The worker's encoder, which keeps its remembered words from one task to the next."""
    return SubwordEncoder(path)
