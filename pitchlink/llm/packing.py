"""Pack tokenized documents into training sequences in their own order.

Cuts may fall at the end of a document, at the end of a sentence or, in passages without either, at
regular places. Dynamic programming over these places finds the cuts with the least padding plus
penalties for splitting documents. The best earlier cut for a place is a minimum over the window of
places within one sequence length, which a monotone queue yields in constant time.
"""

from __future__ import annotations

import re
from collections import deque
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from pitchlink.llm.subwords import SubwordEncoder, default_tokenizer, subword_encoder
from pitchlink.llm.words import slices, split_words

SEQUENCE_TOKENS = 4096
END_OF_DOCUMENT = 2
#: What a cut costs, in tokens of padding: between sentences, and within one.
SENTENCE_PENALTY, WORD_PENALTY = 8, 64
#: Longest stretch without a place to cut.
STRETCH = 128
#: Tokens whose cuts are chosen together.
BLOCK_TOKENS = 1 << 20
PIECES = "start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"


def choose_cuts(places: np.ndarray, penalties: np.ndarray, size: int) -> list[int]:
    """Cuts among ``places`` that split a run of tokens into sequences of at most ``size``.

    ``places`` rise from 0 to the end of the run, no further than ``size`` apart. The last sequence
    stays open: it costs no padding, as more tokens may follow. Returns the chosen places with both
    ends.
    """
    at, cost, last = places.tolist(), [0] * len(places), [0] * len(places)
    penalty = penalties.tolist()
    queue: deque[int] = deque([0])
    for j in range(1, len(at)):
        here = at[j]
        while here - at[queue[0]] > size:
            queue.popleft()
        if j == len(at) - 1:
            first = int(np.searchsorted(places, here - size))
            last[j] = min(range(first, j), key=lambda i: (cost[i], -i))
            break
        last[j] = i = queue[0]
        cost[j] = cost[i] + size - (here - at[i]) + penalty[j]
        value = cost[j] + here
        while queue and cost[queue[-1]] + at[queue[-1]] >= value:
            queue.pop()
        queue.append(j)
    cuts, j = [at[-1]], len(at) - 1
    while j:
        j = last[j]
        cuts.append(at[j])
    return cuts[::-1]


def tail_lengths(length: int, size: int) -> list[int]:
    """Lengths of the sequences for the tokens left at the end.

    A sequence whose length is a power of two needs no padding, so a short rest is split into such
    sequences if that costs less than padding it.
    """
    powers = [1 << bit for bit in reversed(range(length.bit_length())) if length >> bit & 1]
    return powers if (len(powers) - 1) * WORD_PENALTY < size - length else [length]


class _Packer:
    """Packs one partition's stream of documents."""

    def __init__(self, encoder: SubwordEncoder, size: int, first_id: int):
        self.encoder, self.size, self.next_id = encoder, size, first_id
        self.stretch = max(1, min(STRETCH, size // 4))
        # Tokens that hold nothing but punctuation with a full stop, question or exclamation mark.
        vocabulary = encoder.tokenizer.get_vocab()
        self.ends_sentence = np.zeros(max(vocabulary.values()) + 1, bool)
        ends = re.compile(r"[^\w\s]*[.!?][^\w\s]*")
        self.ends_sentence[[i for token, i in vocabulary.items() if ends.fullmatch(token.removesuffix("</w>"))]] = True
        self.ids: list[np.ndarray] = []
        #: Of each held document: its row in the keys, how many of its ids went before, all its ids.
        self.held: list[tuple[int, int, int]] = []
        self.tokens = 0

    def add(self, row: int, ids: np.ndarray) -> None:
        ids = np.append(ids, END_OF_DOCUMENT)
        self.ids.append(ids)
        self.held.append((row, 0, len(ids)))
        self.tokens += len(ids)

    def _places(self, ids: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        penalty = np.full(len(ids) + 1, -1)
        penalty[1:][self.ends_sentence[ids]] = SENTENCE_PENALTY
        penalty[ends] = 0
        penalty[0] = 0
        fixed = np.flatnonzero(penalty >= 0)
        for i in np.flatnonzero(np.diff(fixed) > self.stretch):
            penalty[fixed[i] + self.stretch : fixed[i + 1] : self.stretch] = WORD_PENALTY
        places = np.flatnonzero(penalty >= 0)
        return places, penalty[places]

    def flush(self, last: bool) -> Iterator[tuple[int, int, int, int, int, int, bytes]]:
        """Pieces ``(row, start, length, doc_tokens, sequence, offset, ids)`` of the held documents.

        Unless it is the last time, the open sequence at the end is held back for the next block.
        """
        if not self.tokens:
            return
        ids = np.concatenate(self.ids)
        lengths = np.array([tokens - before for _, before, tokens in self.held])
        ends = np.cumsum(lengths)
        cuts = choose_cuts(*self._places(ids, ends), self.size)
        if last:
            cuts[-1:] = (cuts[-2] + np.cumsum(tail_lengths(cuts[-1] - cuts[-2], self.size))).tolist()
        else:
            cuts.pop()
        packed = ids.astype("<u4")
        doc, at = 0, 0
        for begin, end in zip(cuts[:-1], cuts[1:]):
            while at < end:
                row, before, tokens = self.held[doc]
                stop = min(end, int(ends[doc]))
                start = before + at - int(ends[doc] - lengths[doc])
                yield row, start, stop - at, tokens, self.next_id, at - begin, packed[at:stop].tobytes()
                if stop == ends[doc]:
                    doc += 1
                at = stop
            self.next_id += 1
        if doc < len(self.held):
            row, before, tokens = self.held[doc]
            self.held[doc] = row, before + at - int(ends[doc] - lengths[doc]), tokens
        self.held, self.ids, self.tokens = self.held[doc:], [ids[at:]], len(ids) - at


def pack_documents(
    docs: DataFrame, key: str = "doc_id", text: str = "text", size: int = SEQUENCE_TOKENS, tokenizer: str | None = None
) -> DataFrame:
    """Pieces of documents, placed in sequences of at most ``size`` tokens.

    One row per piece: ``key``, ``start`` (the document's ids before it), ``length``, ``doc_tokens``
    (all ids of the document with the one that ends it), ``sequence_id``, ``offset`` in the sequence
    and ``ids`` as little-endian unsigned 32-bit integers. Every document has a piece, a null or
    empty text one with the end id alone. Each partition packs its own documents in their order and
    needs no shuffle; a partition run again gives the same pieces.
    """
    path = tokenizer or default_tokenizer()
    kind = docs.schema[key].dataType

    def pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = _Packer(subword_encoder(path), size, TaskContext.get().partitionId() << 40)
        keys: list = []

        def pieces(last: bool = False) -> Iterator[pa.RecordBatch]:
            rows = list(packer.flush(last))
            for start in range(0, len(rows), 10_000):
                row, *columns = zip(*rows[start : start + 10_000])
                names = ["start", "length", "doc_tokens", "sequence_id", "offset"]
                whole = [pa.array(column, pa.int64()) for column in columns[:-1]]
                owner = pa.array([keys[r] for r in row], key_type)
                yield pa.RecordBatch.from_arrays([owner, *whole, pa.array(columns[-1], pa.binary())], [key, *names, "ids"])
            held = [packed[0] for packed in packer.held]
            keys[:] = [keys[r] for r in held]
            packer.held = [(i, *packed[1:]) for i, packed in enumerate(packer.held)]

        for batch in batches:
            key_type, start = batch.schema.field(key).type, 0
            for part in slices(batch["value"]):
                words = split_words(part)
                ids, ends = packer.encoder.encode(words)
                offsets = ends[words.offsets]
                for i, one in enumerate(batch[key].slice(start, len(part)).to_pylist()):
                    keys.append(one)
                    packer.add(len(keys) - 1, ids[offsets[i] : offsets[i + 1]])
                start += len(part)
                if packer.tokens >= BLOCK_TOKENS:
                    yield from pieces()
        if packer.tokens:
            yield from pieces(last=True)

    return docs.select(docs[key], docs[text].alias("value")).mapInArrow(pack, f"`{key}` {kind.simpleString()}, {PIECES}")
