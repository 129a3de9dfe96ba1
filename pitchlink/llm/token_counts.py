"""Token counts of texts, however long, in bounded memory.

A huge text is encoded in overlapping chunks. Two neighbours are spliced where both begin a word at
the same character: a tokenizer that splits words by looking only a few characters ahead goes on
alike from there. Where no word begins in the overlap, as within a very long word, the overlap is
widened until one does.
"""

from __future__ import annotations

import os
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from tokenizers import Encoding, Tokenizer

from pitchlink.llm.words import slices

#: Characters of a chunk, and how many of them the next chunk repeats at first.
CHUNK, OVERLAP = 1 << 15, 256
#: Characters that a tokenizer may look ahead to end a word, besides those of a special token.
LOOKAHEAD = 4
#: Characters of short texts that are encoded in one call.
BATCH_CHARS = 1 << 19


def byte_tokenizer_path() -> str:
    """Path of the byte-level tokenizer in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


class _Chunk:
    """The encoding of ``text[start:end]``."""

    def __init__(self, tokenizer: Tokenizer, text: str, start: int, end: int):
        self.start, self.end = start, min(end, len(text))
        self.encoding: Encoding = tokenizer.encode(text[start:end], add_special_tokens=False)

    def token_of_word_at(self, place: int) -> int | None:
        """Index of the token with which a word begins at ``place`` in the text, if one does."""
        word = self.encoding.char_to_word(place - self.start)
        if word is None or self.encoding.word_to_chars(word)[0] != place - self.start:
            return None
        return self.encoding.word_to_tokens(word)[0]


class TokenCounter:
    """Counts the tokens of texts with a tokenizer file, without any tokens that it would add.

    Strings of special tokens within a text count as those tokens, as the tokenizer has it by default.
    """

    def __init__(self, path: str, chunk: int = CHUNK, overlap: int = OVERLAP):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # the cores are busy with other tasks
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        added = self.tokenizer.get_added_tokens_decoder().values()
        #: A word that begins this close to the end of a chunk may begin elsewhere in the whole text.
        self.unsure = LOOKAHEAD + max((len(token.content) for token in added), default=0)
        self.chunk, self.overlap = chunk, max(overlap, 2 * self.unsure)

    def count(self, texts: list[str]) -> list[int]:
        short = [text for text in texts if len(text) <= self.chunk]
        encoded = iter(self.tokenizer.encode_batch_fast(short, add_special_tokens=False))
        return [len(next(encoded)) if len(text) <= self.chunk else self.count_long(text) for text in texts]

    def count_long(self, text: str) -> int:
        counted, first = 0, 0
        left = _Chunk(self.tokenizer, text, 0, self.chunk)
        while left.end < len(text):
            right = _Chunk(self.tokenizer, text, left.end - self.overlap, left.end - self.overlap + self.chunk)
            overlap = self.overlap
            while (splice := self._splice(left, right)) is None:
                if left.end == len(text):
                    return counted + len(left.encoding) - first
                left = _Chunk(self.tokenizer, text, left.start, left.end + overlap)
                overlap *= 2
                if right.end <= left.end:
                    right = _Chunk(self.tokenizer, text, right.start, left.end + self.chunk)
            counted += splice[0] - first
            left, first = right, splice[1]
        return counted + len(left.encoding) - first

    def _splice(self, left: _Chunk, right: _Chunk) -> tuple[int, int] | None:
        """Tokens of each chunk before the first place where both surely begin a word."""
        place = right.start
        while place < left.end - self.unsure:
            ours, theirs = left.token_of_word_at(place), right.token_of_word_at(place)
            if ours is not None and theirs is not None:
                return ours, theirs
            word = right.encoding.char_to_word(place - right.start)
            place = right.start + right.encoding.word_to_chars(word)[1]
        return None


@lru_cache(maxsize=1)
def _counter(path: str, chunk: int, overlap: int) -> TokenCounter:
    """The worker's tokenizer, kept from one task to the next."""
    return TokenCounter(path, chunk, overlap)


def count_tokens(text: Column, tokenizer: str | None = None, chunk: int = CHUNK, overlap: int = OVERLAP) -> Column:
    """How many tokens each text has, as the tokenizer gives them for the whole text.

    ``tokenizer`` is the path of a ``tokenizers`` file whose words end within a few characters of what
    decides them, as those of byte-level tokenizers do. Null and empty texts have 0 tokens. Rows are
    counted one by one, so repeated rows repeat their count, and an empty table gives no rows.
    """
    path = tokenizer or byte_tokenizer_path()

    @F.arrow_udf("long")
    def count(texts: pa.Array) -> pa.Array:
        counter = _counter(path, chunk, overlap)
        return pa.array([n for part in slices(texts, BATCH_CHARS) for n in counter.count(part.to_pylist())], pa.int64())

    return count(text)
