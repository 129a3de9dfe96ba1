"""How far the sources of each language differ in the words they use.

Each language has a matrix of shares: a row per source and a column per term. Most of it belongs to
terms that a source never uses, all of which have the same share there. The matrix is cut into
blocks, and a quadtree over each block says which quadrants are empty. Pairs of sources go through
the tree together: a quadrant that is empty for both is priced at once by its width, and only the
leaves with a term of either source are compared term by term.

Shares are whole billionths with additive smoothing, so that results are exact and repeatable.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pitchlink.llm.words import HELD_COUNTS, Words, slices, split_words
from pitchlink.sources.store import TableStore

#: Documents of a language that must hold a term for it to count.
LEAST_DOCUMENTS = 30
#: What is added to each count, and what all shares of a source add up to, roughly.
ADDED, WHOLE = 5, 1_000_000_000
#: Terms and sources of one block of the matrix.
BLOCK_TERMS, BLOCK_SOURCES = 1024, 256
#: Sources and terms of one leaf of a tree.
LEAF_SOURCES, LEAF_TERMS = 8, 64
COUNTS = "lang string, source string, term string, n long, docs long"


def split_terms(texts: pa.Array) -> Words:
    """Runs of letters and of characters beyond ASCII; only A-Z become lower-case."""
    table = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or 97 <= b <= 122 else 32 for b in range(256))
    texts = pa.concat_arrays([texts.cast(pa.large_binary())])
    _, offsets, data = texts.buffers()
    cleaned = pa.py_buffer(data.to_pybytes().translate(table) if data else b"")
    return split_words(pa.Array.from_buffers(pa.large_string(), len(texts), [None, offsets, cleaned], offset=texts.offset))


def _slice_counts(texts: pa.Array, groups: pa.Table) -> pa.Table:
    """Occurrences of each term per group, and the documents that hold it, for one slice of texts."""
    words = split_terms(texts)
    n_terms = max(1, len(words.distinct))
    pairs, n = np.unique(words.owners * n_terms + words.codes, return_counts=True)
    owners, codes = np.divmod(pairs, n_terms)
    columns = {name: groups[name].take(pa.array(owners)) for name in groups.column_names}
    columns["term"] = words.distinct.take(pa.array(codes)).cast(pa.string())
    return pa.table(columns | {"n": pa.array(n, pa.int64()), "docs": pa.array(np.ones(len(n), np.int64))})


def _added_up(tables: list[pa.Table]) -> pa.Table:
    summed = pa.concat_tables(tables).group_by(["lang", "source", "term"]).aggregate([("n", "sum"), ("docs", "sum")])
    return summed.select(["lang", "source", "term", "n_sum", "docs_sum"]).rename_columns(["lang", "source", "term", "n", "docs"])


def _partial_counts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts of one task, added up before they are shuffled, however frequent a term is."""
    held: list[pa.Table] = []
    for batch in batches:
        start, groups = 0, pa.table({"lang": batch["lang"], "source": batch["source"]})
        for part in slices(batch["text"]):
            held.append(_added_up([_slice_counts(part, groups.slice(start, len(part)))]))
            start += len(part)
            if sum(t.num_rows for t in held) > HELD_COUNTS:
                held = [_added_up(held)]
                if held[0].num_rows > HELD_COUNTS // 2:
                    yield from held.pop().to_batches(max_chunksize=50_000)
    if held:
        yield from _added_up(held).to_batches(max_chunksize=50_000)


def term_counts(docs: DataFrame, least_documents: int = LEAST_DOCUMENTS) -> DataFrame:
    """``lang, source, term, n``: occurrences of each term that enough documents of its language hold.

    Columns of ``docs``: ``lang``, ``source`` and ``text``, without nulls.
    """
    partial = docs.select("lang", "source", "text").mapInArrow(_partial_counts, COUNTS)
    # Tasks have added up their counts, so one exchange by term serves the sums and the check.
    by_source = partial.repartition("lang", "term").groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))
    in_language = F.sum("docs").over(Window.partitionBy("lang", "term"))
    kept = by_source.withColumn("in_language", in_language).where(F.col("in_language") >= least_documents)
    return kept.select("lang", "source", "term", "n")


def _share(n: Column, total: Column, n_terms: Column) -> Column:
    """The smoothed share of a term, in whole billionths and at least 1; null without terms."""
    whole = F.lit(WHOLE).cast("decimal(10,0)") * (n + ADDED).cast("decimal(20,0)")
    return F.call_function("div", whole, F.nullif(total + ADDED * n_terms, F.lit(0)).cast("decimal(20,0)")) + 1


class ShareTree:
    """A quadtree over one block of shares, a row per source and a column per term.

    ``shares`` is 0 where the source never uses the term; there its share is ``unused`` of its row.
    """

    def __init__(self, shares: np.ndarray, unused: np.ndarray):
        self.sources, self.terms = shares.shape
        self.unused = unused
        leaves = [-(-self.sources // LEAF_SOURCES), -(-self.terms // LEAF_TERMS)]
        filled = np.zeros((leaves[0] * LEAF_SOURCES, leaves[1] * LEAF_TERMS), bool)
        filled[: self.sources, : self.terms] = shares > 0
        #: Which quadrants hold a used term: of the leaves first, of the whole block last.
        self.filled = [filled.reshape(leaves[0], LEAF_SOURCES, leaves[1], LEAF_TERMS).any(axis=(1, 3))]
        while self.filled[-1].size > 1:
            below = self.filled[-1]
            even = np.pad(below, [(0, n % 2) for n in below.shape])
            self.filled.append(even.reshape(even.shape[0] // 2, 2, even.shape[1] // 2, 2).any(axis=(1, 3)))
        self.shares = np.where(shares > 0, shares, unused[:, None])

    def distances(self) -> np.ndarray:
        """Sum of absolute differences of each pair of rows; only entries above the diagonal are complete."""
        self.sums = np.zeros((self.sources, self.sources), np.int64)
        if self.terms:
            self._compare(len(self.filled) - 1, 0, 0, 0)
        return self.sums

    def _compare(self, level: int, a: int, b: int, term: int) -> None:
        filled = self.filled[level]
        rows, columns = LEAF_SOURCES << level, LEAF_TERMS << level
        of_a, of_b = slice(a * rows, (a + 1) * rows), slice(b * rows, (b + 1) * rows)
        if not filled[a, term] and not filled[b, term]:
            width = min((term + 1) * columns, self.terms) - term * columns
            self.sums[of_a, of_b] += width * np.abs(self.unused[of_a, None] - self.unused[None, of_b])
        elif level == 0:
            here = slice(term * columns, (term + 1) * columns)
            differences = self.shares[of_a, None, here] - self.shares[None, of_b, here]
            self.sums[of_a, of_b] += np.abs(differences).sum(axis=2)
        else:
            n_rows, n_columns = self.filled[level - 1].shape
            for x in range(2 * a, min(2 * a + 2, n_rows)):
                for y in range(max(x, 2 * b), min(2 * b + 2, n_rows)):
                    for z in range(2 * term, min(2 * term + 2, n_columns)):
                        self._compare(level - 1, x, y, z)


def _block_distances(block: pd.DataFrame) -> pd.DataFrame:
    """Differences of all pairs of sources over the terms of one block.

    Rows without a term list the sources of the block with their share of unused terms.
    """
    listed = block[block["term"].isna()].sort_values(["part", "source"])
    used = block[block["term"].notna()]
    # Terms of the same few sources lie side by side, which leaves more quadrants empty.
    row = used["source"].map({source: i for i, source in enumerate(listed["source"])}).to_numpy(np.int64)
    by_term = pd.DataFrame({"term": used["term"].to_numpy(), "row": row}).groupby("term")["row"].agg(["size", "sum"])
    column = used["term"].map({t: i for i, t in enumerate(by_term.sort_values(["size", "sum"], ascending=False).index)})
    # The other terms of the block are used by none of these sources.
    shares = np.zeros((len(listed), block["block_terms"].max()), np.int64)
    shares[row, column.to_numpy(np.int64)] = used["share"]
    sums = ShareTree(shares, listed["share"].to_numpy(np.int64)).distances()
    names, part = listed["source"].to_numpy(), listed["part"].to_numpy()
    i, j = np.triu_indices(len(listed), 1)
    # A block of two parts compares sources across them only; each part alone has its own block.
    across = (part[i] != part[j]) | (block["low"].iloc[0] == block["high"].iloc[0])
    i, j = i[across], j[across]
    return pd.DataFrame({"lang": block["lang"].iloc[0], "source": names[i], "other": names[j], "value": sums[i, j]})


def _source_distances(counts: DataFrame, groups: DataFrame, terms: DataFrame) -> DataFrame:
    """``lang, source, other, value`` of each pair of sources, in one direction.

    A block covers some terms and one or two parts of the sources, so its size is bounded however many
    there are of either.
    """
    part = F.pmod(F.xxhash64("source"), F.col("n_parts")).cast("int")
    # Every part meets every other one, and itself.
    meetings = F.transform(
        F.sequence(F.lit(0), F.col("n_parts") - 1),
        lambda other: F.struct(F.least(other, part).alias("low"), F.greatest(other, part).alias("high")),
    )
    block = F.pmod(F.xxhash64("term"), F.col("n_blocks")).cast("int")
    used = counts.withColumns({"block": block, "block_terms": F.lit(0).cast("long")})
    in_block = terms.groupBy("lang", block.alias("block")).agg(F.count(F.lit(1)).alias("block_terms"))
    every_block = groups.withColumns({"block": F.explode(F.sequence(F.lit(0), F.col("n_blocks") - 1)), "term": F.lit(None).cast("string")})
    listed = every_block.join(in_block, ["lang", "block"], "left").fillna(0, ["block_terms"])
    columns = ["lang", "source", part.alias("part"), "block", "block_terms", "term", F.inline(meetings)]
    rows = used.select(*columns, "share").unionByName(listed.select(*columns, F.col("unused").alias("share")))
    blocks = rows.groupBy("lang", "block", "low", "high")
    partial = blocks.applyInPandas(_block_distances, "lang string, source string, other string, value long")
    return partial.groupBy("lang", "source", "other").agg(F.sum("value").alias("value"))


def source_divergence(
    spark: SparkSession, docs: DataFrame, least_documents: int = LEAST_DOCUMENTS, top_terms: int = 50, store: TableStore | None = None
) -> DataFrame:
    """What sets each source of a language apart: ``lang, source, part, item, value, rank``.

    Part ``pair`` ranks the language's other sources (``item``) by how much their shares of terms differ
    from the source's, added up over all terms. Part ``term`` ranks the ``top_terms`` terms that the
    source uses more than its language does, by the difference. Both rank from 1, the largest first and
    ties by item. Differences are in billionths.

    Columns of ``docs``: ``lang``, ``source`` and ``text``; nulls count as empty. Repeated rows count each
    time. A source without terms has the smoothed shares of an empty text. A language without terms has
    pairs of value 0, and an empty table no rows.
    """
    store = store or TableStore.for_run(spark)
    docs = docs.select(*(F.coalesce(docs[c], F.lit("")).alias(c) for c in ("lang", "source", "text")))
    counts = store.save(term_counts(docs, least_documents), "term_counts")
    totals = counts.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    by_term = counts.groupBy("lang", "term").agg(F.sum("n").alias("n"))
    languages = by_term.groupBy("lang").agg(
        F.count(F.lit(1)).alias("n_terms"),
        F.sum("n").alias("lang_total"),
        F.ceil(F.count(F.lit(1)) / BLOCK_TERMS).cast("int").alias("n_blocks"),
    )
    found = docs.select("lang", "source").distinct().join(totals, ["lang", "source"], "left").join(languages, "lang", "left")
    sources_of = found.groupBy("lang").agg(F.count(F.lit(1)).alias("n_sources"))
    filled = found.join(sources_of, "lang").fillna(0, ["total", "n_terms", "lang_total"]).fillna(1, ["n_blocks"])
    groups = filled.withColumns(
        {
            "unused": F.coalesce(_share(F.lit(0), F.col("total"), F.col("n_terms")), F.lit(0)),
            "n_parts": F.ceil(F.col("n_sources") / BLOCK_SOURCES).cast("int"),
        }
    )
    groups = store.save(groups, "sources")
    shares = counts.join(groups, ["lang", "source"]).withColumn("share", _share(F.col("n"), F.col("total"), F.col("n_terms")))

    ends = F.array(F.struct("source", F.col("other").alias("item")), F.struct(F.col("other").alias("source"), F.col("source").alias("item")))
    one_way = _source_distances(shares, groups, by_term.join(languages, "lang"))
    pairs = one_way.select("lang", F.explode(ends).alias("ends"), "value").select("lang", "ends.*", "value")

    in_language = by_term.withColumnRenamed("n", "lang_n")
    own = shares.join(in_language, ["lang", "term"])
    value = F.col("share") - _share(F.col("lang_n"), F.col("lang_total"), F.col("n_terms"))
    terms = own.select("lang", "source", F.col("term").alias("item"), value.alias("value")).where("value > 0")

    largest_first = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    ranked = lambda rows, part: rows.select(
        "lang", "source", F.lit(part).alias("part"), "item", "value", F.row_number().over(largest_first).alias("rank")
    )
    return ranked(pairs, "pair").unionByName(ranked(terms, "term").where(F.col("rank") <= top_terms))
