"""Score texts with a small causal self-attention model over subword ids.

The model is one attention layer, trained in numpy. It predicts the class of the next subword: the
most frequent subwords are classes of their own, the others share classes with subwords that follow
the same ones. Classes lie in groups: the model predicts the group first and then the class within it, so
that learning from a subword takes a score per group and per class of one group, not one per class. How often each subword occurs within its class, and which class follows which subword,
is counted over the whole training corpus. Long texts are scored in overlapping windows: each window
reads a stretch of context and scores only the ids after it, so every id is scored once.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field, replace
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchlink.llm.subwords import default_tokenizer, subword_encoder
from pitchlink.llm.words import Words, bounded_sample, slices, split_words
from pitchlink.sources.store import TableStore

#: Ids that a window reads, and how many of them it scores.
WINDOW, SCORED = 64, 32
WIDTH = 16
CLASSES, OWN_CLASS = 256, 208
#: Groups of classes, and classes in each.
GROUPS, MEMBERS = 16, 16
#: Subwords that are told apart as context; the others stand for their class.
CONTEXT_SUBWORDS = 3072
#: Texts that give the attention weights their start, and windows from each, at most. All texts then train them.
TRAINING_TEXTS, TEXT_WINDOWS = 4_000, 8
STEPS, BATCH, RATE = 1000, 64, 1e-2
#: Rate at which a task begins to train on its own texts.
PASS_RATE = 3e-3
SMOOTHING = 0.5
#: What training changes in a model.
TRAINED = ("query", "key", "value", "distance", "output", "group_output")
#: Added to every slope. Without it, the means of slopes of rare subwords fade to numbers so small that
#: processors take many times longer over them.
LEAST_SLOPE = np.float32(1e-15)
#: Windows that are scored together: few enough for their numbers to stay in the processor's cache.
SCORE_BATCH = 128
#: Bound on attention scores and on what the context adds to a class, so that their exponentials need
#: no further scaling.
LARGEST_LOGIT = np.float32(60)
LEAST_SUM = np.float32(1e-30)
NEVER = np.float32(-1e9)


def split_lowered(texts: pa.Array) -> Words:
    """Words between ASCII white space, with A-Z lower-cased."""
    return split_words(pc.ascii_lower(texts))


@dataclass
class AttentionModel:
    """Ids run from 0 to ``end``, which stands for the end of a text and opens its context."""

    end: int
    #: Per id: its class, its slot as context, and its log share of the class.
    classes: np.ndarray
    slots: np.ndarray
    log_share: np.ndarray
    #: Per id: how often it begins a word, or ends the text, rather than going on with a word.
    begins: np.ndarray
    #: Words of the training corpus that begin with a subword of each class.
    class_words: np.ndarray
    #: Per slot: log frequency of the classes that follow it.
    following: np.ndarray
    query: np.ndarray
    key: np.ndarray
    value: np.ndarray
    #: Preference for each distance between a place and the context it reads.
    distance: np.ndarray
    output: np.ndarray
    group_output: np.ndarray = field(default_factory=lambda: np.zeros((WIDTH, GROUPS), np.float32))

    @cached_property
    def following_groups(self) -> np.ndarray:
        """Per slot: log frequency of the groups that follow it."""
        return np.log(np.exp(self.following).reshape(-1, GROUPS, MEMBERS).sum(axis=2))

    @cached_property
    def following_members(self) -> np.ndarray:
        """Per slot: log frequency of the classes that follow it, each within its group."""
        return self.following - np.repeat(self.following_groups, MEMBERS, axis=1)

    def begin_share(self, ids: np.ndarray) -> np.ndarray:
        """Per class: the share of it that is one of ``ids`` at the beginning of a word."""
        held = np.exp(self.log_share[ids]) * self.begins[ids]
        return np.bincount(self.classes[ids], held, CLASSES).astype(np.float32)

    def _attention(self, slots: np.ndarray, scored: int, hidden: np.ndarray | None = None) -> tuple[np.ndarray, ...]:
        """Context vectors for the last ``scored`` places of each row of ``slots``, and what they are made of.

        The weights of a place are given before their division by ``total``.
        """
        queries, keys, values = _rows(self.query, slots[:, -scored:]), _rows(self.key, slots), _rows(self.value, slots)
        back = np.arange(slots.shape[1] - scored, slots.shape[1])[:, None] - np.arange(slots.shape[1])
        weights = queries @ keys.transpose(0, 2, 1)
        weights += np.where(back >= 0, self.distance[np.maximum(back, 0)], NEVER)
        np.minimum(weights, LARGEST_LOGIT, out=weights)
        np.exp(weights, out=weights)
        seen = np.ones((*slots.shape, 1), np.float32)
        if hidden is not None:
            values[hidden], seen[hidden] = 0, 0
        total = weights @ seen + LEAST_SUM
        return queries, keys, values, weights, total, weights @ values / total

    def _group_shares(self, context: np.ndarray, slots: np.ndarray) -> np.ndarray:
        """Probability of each group in each place."""
        return _shares(context @ self.group_output + _rows(self.following_groups, slots))

    def _member_shares(self, context: np.ndarray, slots: np.ndarray, groups: np.ndarray) -> np.ndarray:
        """Probability of each class within the group that is given for each place, in rising order."""
        scores = _rows(self.following_members.reshape(-1, MEMBERS), slots * GROUPS + groups)
        for rows, columns in _runs(groups):
            scores[rows] += context[rows] @ self.output[:, columns]
        return _shares(scores)

    def _begin_shares(self, context: np.ndarray, slots: np.ndarray, sums: np.ndarray) -> np.ndarray:
        """Share of each group, in each place, that begins a word or ends the text.

        ``sums`` adds up the classes of each group in its first column, and those parts in its second.
        """
        scores = context @ self.output
        scores += _rows(self.following_members, slots)
        np.exp(scores, out=scores)
        whole, begun = (scores.reshape(-1, GROUPS, MEMBERS).transpose(1, 0, 2) @ sums).transpose(2, 1, 0)
        return begun / whole

    def log_probabilities(
        self, ids: np.ndarray, offsets: np.ndarray, asked: np.ndarray | None = None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Natural log probability of each id given those before it in its text, and that of any id
        which begins a word or ends the text in its place.

        Each text has one entry more than ids, the last, for its end. The second result is worked out
        where ``asked`` is true, by default everywhere.
        """
        begin_share = self.begin_share(np.arange(self.end + 1))
        sums = np.stack([np.ones_like(begin_share), begin_share], axis=1).reshape(GROUPS, MEMBERS, 2)
        lengths = np.diff(offsets) + 1
        windows = -(-lengths // SCORED)
        owners = np.repeat(np.arange(len(lengths)), windows)
        step = np.arange(len(owners)) - np.repeat(np.cumsum(windows) - windows, windows)
        begins = offsets[:-1] + np.arange(len(lengths))
        out, fresh = np.zeros((2, len(ids) + len(lengths)))
        # Place p of a text reads the id before p, and the end id at its start.
        read, target = self.slots[np.insert(ids, offsets[:-1], self.end)], np.insert(ids, offsets[1:], self.end)
        classes = self.classes[target]
        for first in range(0, len(owners), SCORE_BATCH):
            text, begin = owners[first : first + SCORE_BATCH], step[first : first + SCORE_BATCH] * SCORED
            place = begin[:, None] + np.arange(SCORED - WINDOW, SCORED)
            at = begins[text][:, None] + place
            slots = read[np.clip(at, 0, len(read) - 1)]
            scored = place[:, -SCORED:] < lengths[text][:, None]
            context = self._attention(slots, SCORED, place < 0)[-1][scored]
            at = at[:, -SCORED:][scored]
            order = np.argsort((classes[at] // MEMBERS).astype(np.uint8), kind="stable")
            at, context = at[order], context[order]
            slots, (group, member), rows = read[at], np.divmod(classes[at], MEMBERS), np.arange(len(at))
            groups = self._group_shares(context, slots)
            out[at] = np.log(groups[rows, group])
            out[at] += np.log(self._member_shares(context, slots, group)[rows, member])
            if asked is not None:
                rows = np.flatnonzero(asked[at])
                context, slots, groups = context[rows], slots[rows], groups[rows]
            fresh[at[rows]] = np.log(np.einsum("ij,ij->i", groups, self._begin_shares(context, slots, sums)))
        return out + self.log_share[target], fresh

    def train(self, windows: np.ndarray, steps: int = STEPS) -> None:
        """Fit the attention weights to rows of ``WINDOW + 1`` ids by Adam."""
        random, adam = np.random.default_rng(0), Adam(self)
        for step in range(1, steps + 1):
            batch = windows[random.integers(0, len(windows), BATCH)]
            adam.change(self.slopes(batch), RATE * min(1.0, 2 * (1 - step / (steps + 1))))
        self.bound_output()

    def slopes(self, batch: np.ndarray) -> dict[str, np.ndarray]:
        """How the loss over rows of ``WINDOW + 1`` ids changes with each trained weight."""
        back = np.arange(WINDOW)[:, None] - np.arange(WINDOW)
        slots = self.slots[batch[:, :-1]]
        queries, keys, values, weights, total, context = self._attention(slots, WINDOW)
        classes = self.classes[batch[:, 1:]].ravel()
        order = np.argsort((classes // MEMBERS).astype(np.uint8), kind="stable")
        (group, member), rows = np.divmod(classes[order], MEMBERS), np.arange(len(order))
        flat, before = context.reshape(-1, WIDTH)[order], slots.ravel()[order]
        group_error, error = self._group_shares(flat, before), self._member_shares(flat, before, group)
        group_error[rows, group] -= 1
        error[rows, member] -= 1
        to_flat, output = group_error @ self.group_output.T, np.zeros_like(self.output)
        for run, columns in _runs(group):
            to_flat[run] += error[run] @ self.output[:, columns].T
            output[:, columns] = flat[run].T @ error[run]
        to_context = np.empty_like(context)
        to_context.reshape(-1, WIDTH)[order] = to_flat / len(order)
        to_sum = to_context / total
        to_scores = to_sum @ values.transpose(0, 2, 1)
        to_scores -= np.einsum("ijk,ijk->ij", to_sum, context)[:, :, None]
        to_scores *= weights
        cells = (slots.reshape(-1, 1) * WIDTH + np.arange(WIDTH)).ravel()
        return {
            "output": output / len(order),
            "group_output": flat.T @ group_error / len(order),
            "query": self._by_slot(cells, to_scores @ keys),
            "key": self._by_slot(cells, to_scores.transpose(0, 2, 1) @ queries),
            "value": self._by_slot(cells, weights.transpose(0, 2, 1) @ to_sum),
            "distance": np.bincount(back[back >= 0], to_scores.sum(axis=0)[back >= 0], WINDOW).astype(np.float32),
        }

    def bound_output(self) -> None:
        """The context vector is a weighted mean of values, so their products bound its own."""
        for name in ("output", "group_output"):
            output = getattr(self, name)
            setattr(self, name, output / max(1.0, float(np.abs(self.value @ output).max()) / float(LARGEST_LOGIT)))

    def _by_slot(self, cells: np.ndarray, slope: np.ndarray) -> np.ndarray:
        out = np.zeros(self.query.size, np.float32)
        # Arrays of a broadcast model have types equal to numpy's own but not the same, which add.at is slow with.
        np.add.at(out, cells.view(np.intp), slope.ravel().view(np.float32))
        return out.reshape(self.query.shape)


def _rows(table: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Rows ``at`` of a table, all of which must exist: taking them unchecked is faster."""
    return table.take(at, axis=0, mode="clip")


def _shares(scores: np.ndarray) -> np.ndarray:
    """Exponentials of ``scores``, divided by their sum in each row."""
    np.exp(np.minimum(scores, LARGEST_LOGIT, out=scores), out=scores)
    scores /= (scores @ np.ones(scores.shape[1], np.float32) + LEAST_SUM)[:, None]
    return scores


def _runs(groups: np.ndarray) -> list[tuple[slice, slice]]:
    """Per group: where it stands in ``groups``, which are in rising order, and its classes."""
    bounds = np.searchsorted(groups, np.arange(GROUPS + 1))
    return [(slice(a, b), slice(g * MEMBERS, (g + 1) * MEMBERS)) for g, (a, b) in enumerate(zip(bounds, bounds[1:]))]


class Adam:
    """Changes a model's trained weights, which it copies first, against their slopes."""

    def __init__(self, model: AttentionModel):
        self.step, self.weights = 0, {name: getattr(model, name).copy() for name in TRAINED}
        self.moments = {name: (np.zeros_like(w), np.zeros_like(w)) for name, w in self.weights.items()}
        for name, weights in self.weights.items():
            setattr(model, name, weights)

    def change(self, slopes: dict[str, np.ndarray], rate: float) -> None:
        """Takes the arrays in ``slopes`` for its own use."""
        self.step += 1
        scale, rate = float(np.sqrt(1 - 0.99**self.step)), float(rate)
        for name, slope in slopes.items():
            mean, square = self.moments[name]
            slope += LEAST_SLOPE
            mean *= 0.9
            mean += 0.1 * slope
            square *= 0.99
            slope *= slope
            slope *= 0.01
            square += slope
            np.sqrt(square, out=slope)
            slope += 1e-8 * scale
            np.divide(mean, slope, out=slope)
            slope *= rate * scale / (1 - 0.9**self.step)
            self.weights[name] -= slope


def train_on_all(model: AttentionModel, encoded: DataFrame) -> None:
    """Train the attention weights further on every id of the encoded texts.

    Each task starts from ``model`` and goes once through its own texts. The weights become the mean
    over tasks, each counting by the windows it read.
    """
    shared = encoded.sparkSession.sparkContext.broadcast(model)

    def learn(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = replace(shared.value)
        adam, n, waiting = Adam(own), 0, np.zeros(0, np.int64)

        def read(windows: np.ndarray) -> None:
            adam.change(own.slopes(windows), PASS_RATE / np.sqrt(1 + adam.step / 100))

        for batch in batches:
            for part in slices(batch["ids"]):
                ids = np.frombuffer(b"".join(part.to_pylist()), np.min_scalar_type(own.end))
                waiting = np.concatenate([waiting, ids])
                # Windows share one id: the last that one predicts is the first that the next one reads.
                while len(waiting) > BATCH * WINDOW:
                    read(np.lib.stride_tricks.sliding_window_view(waiting[: BATCH * WINDOW + 1], WINDOW + 1)[::WINDOW])
                    waiting, n = waiting[BATCH * WINDOW :], n + BATCH
        if len(waiting):
            rows = -(-len(waiting) // WINDOW)
            filled = np.append(waiting, np.full(rows * WINDOW + 1 - len(waiting), own.end))
            read(np.lib.stride_tricks.sliding_window_view(filled, WINDOW + 1)[::WINDOW])
            n += rows
        if n:
            weights = np.concatenate([*(getattr(own, name).ravel() for name in TRAINED), [1.0]]) * n
            table = pa.table({"cell": np.arange(len(weights)), "weight": weights})
            yield from table.to_batches(max_chunksize=50_000)

    learned = encoded.select("ids").mapInArrow(learn, "cell long, weight double")
    found = learned.groupBy("cell").agg(F.sum("weight").alias("weight")).toArrow().sort_by("cell")["weight"].to_numpy()
    shared.destroy()
    if len(found):
        at = 0
        for name in TRAINED:
            old = getattr(model, name)
            setattr(model, name, (found[at : at + old.size] / found[-1]).reshape(old.shape).astype(np.float32))
            at += old.size
        model.bound_output()


def subword_counts(words: DataFrame, tokenizer: str) -> tuple[np.ndarray, np.ndarray]:
    """How often each subword id occurs in a corpus, and how often it begins a word.

    The corpus is given as its different words, ``word``, and their counts ``n``.
    """

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = subword_encoder(tokenizer)
        total = np.zeros((2, encoder.tokenizer.get_vocab_size()))
        for batch in batches:
            ids, offsets = encoder.encode_words(batch["word"])
            n, lengths = batch["n"].to_numpy(), np.diff(offsets)
            total[0] += np.bincount(ids, np.repeat(n, lengths), total.shape[1])
            total[1] += np.bincount(ids[offsets[:-1][lengths > 0]], n[lengths > 0], total.shape[1])
        seen = np.flatnonzero(total[0])
        columns = [pa.array(seen), *(pa.array(t[seen].astype(np.int64)) for t in total)]
        yield pa.RecordBatch.from_arrays(columns, ["id", "n", "first"])

    rows = words.select("word", "n").mapInArrow(count, "id long, n long, first long")
    counts = np.zeros((2, subword_encoder(tokenizer).tokenizer.get_vocab_size()))
    for i, *n in rows.groupBy("id").agg(F.sum("n"), F.sum("first")).collect():
        counts[:, i] = n
    return counts[0], counts[1]


def _training_windows(texts: DataFrame, end: int, tokenizer: str) -> np.ndarray:
    """Evenly spread windows of ids from each text, shorter texts filled up with end ids."""

    def pick(found: pa.Array) -> pa.Array:
        out = []
        for part in slices(found):
            words = split_lowered(part)
            ids, ends = subword_encoder(tokenizer).encode(words)
            offsets = ends[words.offsets]
            for start, stop in zip(offsets[:-1], offsets[1:]):
                padded = np.concatenate([[end], ids[start:stop], np.full(WINDOW, end)])
                begins = np.linspace(0, stop - start, min(TEXT_WINDOWS, 1 + (stop - start) // WINDOW), endpoint=False)
                out.append(np.concatenate([padded[int(b) : int(b) + WINDOW + 1] for b in begins]))
        return pa.array(out, pa.list_(pa.int32()))

    pick.__annotations__ = {"found": pa.Array, "return": pa.Array}
    rows = texts.select(F.arrow_udf(pick, "array<int>")("text").alias("ids")).collect()
    return np.array([i for row in rows for i in row["ids"]], np.int64).reshape(-1, WINDOW + 1)


def encode_texts(texts: DataFrame, tokenizer: str) -> DataFrame:
    """Column ``ids``: per text the end id, which opens it, and its own ids, packed as whole numbers."""

    @F.arrow_udf("binary")
    def encode(found: pa.Array) -> pa.Array:
        encoder, out = subword_encoder(tokenizer), []
        end = encoder.tokenizer.get_vocab_size()
        for part in slices(found):
            words = split_lowered(part)
            ids, ends = encoder.encode(words)
            offsets = ends[words.offsets]
            packed = np.insert(ids, offsets[:-1], end).astype(np.min_scalar_type(end))
            bounds = offsets + np.arange(len(offsets))
            out += [packed[a:b].tobytes() for a, b in zip(bounds[:-1], bounds[1:])]
        return pa.array(out, pa.binary())

    return texts.select(encode("text").alias("ids"))


def pair_counts(encoded: DataFrame, before: np.ndarray, after: np.ndarray) -> np.ndarray:
    """How often an id of each row is followed by one of each column, over all encoded texts.

    ``before`` gives the row of each id and ``after`` its column; ids with -1 are left out. The last id
    stands for the end of a text and opens it. Tasks add up their own counts, at most one per cell.
    """
    end, shape = len(before) - 1, (int(before.max()) + 1, int(after.max()) + 1)

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(shape[0] * shape[1], np.int64)
        for batch in batches:
            for part in slices(batch["ids"]):
                ids = np.frombuffer(b"".join(part.to_pylist()), np.min_scalar_type(end))
                row, column = before[ids], after[np.append(ids[1:], end)]
                known = (row >= 0) & (column >= 0)
                np.add.at(total, row[known] * shape[1] + column[known], 1)
        seen = np.flatnonzero(total)
        for first in range(0, len(seen), 50_000):
            some = seen[first : first + 50_000]
            yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(total[some])], ["cell", "n"])

    counted = encoded.select("ids").mapInArrow(count, "cell long, n long").groupBy("cell").agg(F.sum("n").alias("n"))
    found = counted.toArrow()
    out = np.zeros(shape[0] * shape[1], np.float32)
    out[found["cell"].to_numpy()] = found["n"].to_numpy()
    return out.reshape(shape)


def _classes(counts: np.ndarray, encoded: DataFrame) -> np.ndarray:
    """A class per id: frequent ids have their own, the others are clustered by the ids before them."""
    order = np.argsort(-counts, kind="stable")
    classes = np.full(len(counts), CLASSES - 1)
    classes[order[:OWN_CLASS]] = np.arange(OWN_CLASS)
    own, ids = classes < OWN_CLASS, np.arange(len(counts))
    profile = pair_counts(encoded, np.where(own, classes, -1), np.where(own, -1, ids)).T
    rare = np.flatnonzero(profile.any(axis=1))
    if not len(rare):
        return classes
    profile = profile[rare]
    profile = np.sqrt(profile / profile.sum(axis=1, keepdims=True))
    heavy = np.argsort(-counts[rare], kind="stable")[: CLASSES - OWN_CLASS]
    centres = profile[heavy]
    for _ in range(8):
        nearest = (profile @ centres.T).argmax(axis=1)
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, profile)
        centres = sums / np.maximum(np.linalg.norm(sums, axis=1, keepdims=True), 1e-6)
    classes[rare] = OWN_CLASS + nearest
    return classes


def fit_attention_model(
    texts: DataFrame, words: DataFrame, n_texts: int, key: str = "key", tokenizer: str | None = None
) -> AttentionModel:
    """Learn from the column ``text``, whose word counts are ``words``.

    The classes, the shares of subwords within them and the counts of what follows each subword cover
    every text, whose ids are stored once for this. The attention weights start from what
    ``TRAINING_TEXTS`` texts at most teach them, and are then trained on every text. Without any text,
    all subwords are equally likely.
    """
    path = tokenizer or default_tokenizer()
    counts, firsts = (np.append(c, n) for c, n in zip(subword_counts(words, path), (n_texts, 0)))
    end = len(counts) - 1
    chosen = bounded_sample(texts.select(key), key, TRAINING_TEXTS)
    # The sample's size is bounded, so it may be sent to every executor instead of moving texts.
    windows = _training_windows(texts.join(F.broadcast(chosen.distinct()), key, "left_semi"), end, path)
    encoded = TableStore.for_run(texts.sparkSession).save(encode_texts(texts, path), "encoded")
    classes = _classes(counts, encoded)
    # Classes that begin words about equally often share a group, which makes groups easier to predict.
    begun, held = (np.bincount(classes, n, CLASSES) for n in (firsts, counts))
    classes = np.argsort(np.argsort((begun + SMOOTHING) / (held + 2 * SMOOTHING), kind="stable"))[classes]
    slots = CONTEXT_SUBWORDS + classes
    frequent = np.argsort(-counts, kind="stable")[:CONTEXT_SUBWORDS]
    slots[frequent] = np.arange(len(frequent))
    in_class = np.bincount(classes, counts + SMOOTHING, CLASSES)
    seen = np.zeros((CONTEXT_SUBWORDS + CLASSES, CLASSES), np.float32)
    counted = pair_counts(encoded, slots, classes)
    seen[: counted.shape[0], : counted.shape[1]] = counted
    overall = (in_class + SMOOTHING) / (in_class + SMOOTHING).sum()
    following = (seen + 20 * overall) / (seen.sum(axis=1, keepdims=True) + 20)
    begins = (firsts + SMOOTHING) / (counts + 2 * SMOOTHING)
    begins[end] = 1.0
    random = np.random.default_rng(0)
    table = lambda: (random.standard_normal((CONTEXT_SUBWORDS + CLASSES, WIDTH)) * 0.3).astype(np.float32)
    model = AttentionModel(
        end, classes, slots, np.log((counts + SMOOTHING) / in_class[classes]), begins,
        np.bincount(classes, firsts, CLASSES), np.log(following).astype(np.float32),
        table(), table(), table(), np.zeros(WINDOW, np.float32), np.zeros((WIDTH, CLASSES), np.float32),
    )
    if len(windows):
        model.train(windows)
        train_on_all(model, encoded)
    return model
