"""How differently the sources of a language use its words, and which words set a source apart.

Every source of a language is a row of a matrix of word counts, every kept
word a column.  Sources lack most of each other's words, so the matrix is
stored as quadtrees: a square is split into four until it is empty or a single
count.  Two sources are compared by walking their quadrants side by side.
Where both are empty nothing is visited: all such words cost the same, and
their number times that cost is added at the end.

The matrix is cut into blocks of bounded height and width, one task at a
time, so neither the vocabulary nor the number of sources must fit a worker.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from deskpulse.llm.batches import slices
from deskpulse.llm.words import split_words
from deskpulse.operators.reuse import materialize

# Sources and words of a block, on average: hashes deal them out.
ROWS, COLUMNS = 32, 512
SLICE_BYTES = 16 << 20

COUNTS = "lang string, source string, term string, n long, docs long"
DISTANCES = "lang string, a string, b string, apart long, seen long"


def _folding() -> np.ndarray:
    """Byte for byte: letters in lower case, a space for any other ASCII character."""
    table = np.arange(256, dtype=np.uint8)
    table[:128] = ord(" ")
    for first in b"A", b"a":
        table[first[0] : first[0] + 26] = np.arange(ord("a"), ord("a") + 26)
    return table


_FOLD = _folding()


def _terms(texts: pa.Array):
    """The terms of each text: runs of letters and of characters beyond ASCII."""
    if texts.buffers()[2] is None:
        return split_words(texts)
    offsets = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset : texts.offset + len(texts) + 1]
    data = _FOLD[np.frombuffer(texts.buffers()[2], np.uint8)[offsets[0] : offsets[-1]]]
    buffers = [None, pa.py_buffer(offsets - offsets[0]), pa.py_buffer(data)]
    return split_words(pa.Array.from_buffers(pa.string(), len(texts), buffers))


def _count_slice(part: pa.RecordBatch) -> pa.RecordBatch:
    """Occurrences and documents of each term in each group of a slice of documents."""
    words = _terms(part.column("text"))
    width = max(len(words.vocabulary), 1)
    code = lambda name: part.column(name).dictionary_encode().indices.to_numpy().astype(np.int64)
    # A group's number is that of its first document.
    _, first, group = np.unique(code("lang") * part.num_rows + code("source"), return_index=True, return_inverse=True)
    group = first[group]
    document = np.repeat(np.arange(part.num_rows), words.counts)
    in_document, n = np.unique(document * width + words.codes, return_counts=True)
    cells, which = np.unique(group[in_document // width] * width + in_document % width, return_inverse=True)
    row, term = pa.array(cells // width), pa.array(cells % width)
    return pa.RecordBatch.from_arrays(
        [
            part.column("lang").take(row),
            part.column("source").take(row),
            words.vocabulary.take(term),
            pa.array(np.bincount(which, n, len(cells)).astype(np.int64)),
            pa.array(np.bincount(which, minlength=len(cells)).astype(np.int64)),
        ],
        names=["lang", "source", "term", "n", "docs"],
    )


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch, "text", SLICE_BYTES):
            yield _count_slice(part)


class Quadtree:
    """The non-empty cells of a square matrix, with their values.

    Level ``l`` has four entries for each non-empty quadrant of side
    ``2 ** (height - l)``: the numbers of its quarters among the non-empty
    ones of the next level, or -1.  On the last level they number values.
    """

    def __init__(self, rows: np.ndarray, columns: np.ndarray, values: np.ndarray, height: int):
        path = np.zeros(len(rows), np.int64)
        for bit in range(height - 1, -1, -1):
            path = path << 2 | (rows >> bit & 1) << 1 | columns >> bit & 1
        order = np.argsort(path)
        path, self.values = path[order], values[order]
        self.levels = []
        above = np.zeros(1, np.int64)
        for level in range(height):
            quarters = np.unique(path >> 2 * (height - level - 1))
            numbers = np.full((len(above), 4), -1, np.int64)
            numbers[np.searchsorted(above, quarters >> 2), quarters & 3] = np.arange(len(quarters))
            self.levels.append(numbers)
            above = quarters


def row_distances(tree: Quadtree, empty: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For rows ``i < j``: the summed differences of their values, and in how many columns either has one.

    ``empty`` holds the value that stands for an empty cell in each row.
    """
    n, height = len(empty), len(tree.levels)
    a = b = row_a = row_b = np.zeros(1, np.int64)
    for level, numbers in enumerate(tree.levels):
        # An empty quadrant has empty quarters only.
        numbers = np.vstack([numbers, np.full(4, -1)])
        side = 1 << (height - level - 1)
        found = []
        for up, down in ((0, 0), (0, 1), (1, 0), (1, 1)):
            next_a, next_b = 2 * row_a + up, 2 * row_b + down
            ordered = (next_a < next_b) if side == 1 else (next_a <= next_b)
            ordered &= next_b * side < n
            for half in (0, 1):
                quarter_a, quarter_b = numbers[a, 2 * up + half], numbers[b, 2 * down + half]
                on = ordered & ((quarter_a >= 0) | (quarter_b >= 0))
                found.append((quarter_a[on], quarter_b[on], next_a[on], next_b[on]))
        a, b, row_a, row_b = map(np.concatenate, zip(*found))
    value = lambda cell, row: np.where(cell >= 0, np.append(tree.values, 0)[cell], empty[row])
    apart = np.abs(value(a, row_a) - value(b, row_b))
    pair = row_a * n + row_b
    # Exact in double precision: a row's values add up to little more than 10^9.
    return (
        np.bincount(pair, apart, n * n).astype(np.int64).reshape(n, n),
        np.bincount(pair, minlength=n * n).reshape(n, n),
    )


def _compare_block(block: pa.Table) -> pa.Table:
    """Distances of the sources of two row blocks over the words of one column block."""
    heads = block.filter(pc.is_null(block["term"])).sort_by([("band", "ascending"), ("source", "ascending")])
    cells = block.filter(pc.is_valid(block["term"]))
    sources, band = heads["source"].combine_chunks(), heads["band"].to_numpy()
    rows = pc.index_in(cells["source"], value_set=sources).to_numpy().astype(np.int64)
    terms = cells["term"].combine_chunks().dictionary_encode()
    columns = terms.indices.to_numpy().astype(np.int64)
    height = max(len(sources), len(terms.dictionary), 2) - 1
    tree = Quadtree(rows, columns, cells["p"].to_numpy(), int(height).bit_length())
    apart, seen = row_distances(tree, heads["p"].to_numpy())
    first, last = block["low"][0].as_py(), block["high"][0].as_py()
    a, b = np.nonzero(seen)
    # Two sources of one block are compared where that block meets itself.
    wanted = (band[a] == first) & (band[b] == last)
    a, b = a[wanted], b[wanted]
    lang = pa.repeat(block["lang"][0], len(a))
    return pa.table(
        [lang, sources.take(pa.array(a)), sources.take(pa.array(b)), pa.array(apart[a, b]), pa.array(seen[a, b])],
        names=["lang", "a", "b", "apart", "seen"],
    )


def _share(n: str, total: str, prior: int) -> Column:
    """One more than the smoothed share of a word in whole billionths."""
    return F.expr(f"1 + (cast(1000000000 as decimal(10)) * ({n} + {prior})) div ({total} + {prior} * n_terms)")


def _distances(cells: DataFrame, groups: DataFrame) -> DataFrame:
    """Distance parts of each two sources, ``a`` in a block not after that of ``b``."""
    bands = F.ceil(F.col("n_sources") / ROWS)
    band = F.pmod(F.xxhash64("source"), bands)
    strips = F.ceil(F.col("n_terms") / COLUMNS)
    # Every block needs the shares of words that a source lacks.
    heads = groups.where("n_terms > 0").select(
        "lang", "source", F.lit(None).cast("string").alias("term"), F.col("p_none").alias("p"),
        F.explode(F.sequence(F.lit(0).cast("long"), strips - 1)).alias("strip"), band.alias("band"), bands.alias("bands"),
    )
    rows = cells.select("lang", "source", "term", "p", F.pmod(F.xxhash64("term"), strips).alias("strip"), band.alias("band"), bands.alias("bands"))
    rows = rows.unionByName(heads).withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("bands") - 1)))
    rows = rows.select("*", F.least("band", "other").alias("low"), F.greatest("band", "other").alias("high"))
    parts = rows.groupBy("lang", "strip", "low", "high").applyInArrow(_compare_block, DISTANCES)
    return parts.groupBy("lang", "a", "b").agg(F.sum("apart").alias("apart"), F.sum("seen").alias("seen"))


def divergence(docs: DataFrame, min_docs: int = 30, prior: int = 5, top: int = 50) -> DataFrame:
    """Distances between the sources of each language, and the words each source prefers.

    Takes ``lang``, ``source`` and ``text`` of every document; null counts as
    empty text, and an empty language or source is one like any other.
    Terms are runs of letters and characters beyond ASCII, with A-Z in lower
    case; a language keeps those in at least ``min_docs`` of its documents.
    A kept term has in each source, and in the language as a whole, the share
    ``1 + floor(10^9 * (n + prior) / (all + prior * terms))``.

    Returns ``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank``:
    for part ``pair`` every other source of the language with the summed
    differences of all shares (0 if no term is kept), and for part ``term``
    the ``top`` terms whose share in the source exceeds that in the language
    most, with the excess.  Greater values rank first, then items by their
    bytes.  Every result is a whole number and doesn't depend on the order or
    partitioning of the documents.
    """
    docs = docs.select(*[F.coalesce(docs[c].cast("string"), F.lit("")).alias(c) for c in ("lang", "source", "text")])
    counts = docs.mapInArrow(_count_terms, COUNTS).groupBy("lang", "source", "term")
    counts = counts.agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))
    term = Window.partitionBy("lang", "term")
    counts = counts.select("*", F.sum("docs").over(term).alias("all_docs"), F.sum("n").over(term).alias("n_lang"))
    counts = materialize(counts.where(F.col("all_docs") >= min_docs).select("lang", "source", "term", "n", "n_lang"))

    langs = counts.groupBy("lang").agg(F.count_distinct("term").alias("n_terms"), F.sum("n").alias("lang_total"))
    totals = counts.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    groups = docs.select("lang", "source").distinct().join(totals, ["lang", "source"], "left").join(langs, "lang", "left")
    sources = groups.groupBy("lang").agg(F.count(F.lit(1)).alias("n_sources"))
    groups = groups.join(sources, "lang").na.fill(0, ["total", "n_terms", "lang_total"])
    groups = materialize(groups.withColumn("p_none", F.when(F.col("n_terms") > 0, _share("0", "total", prior))))

    cells = counts.join(groups, ["lang", "source"]).withColumn("p", _share("n", "total", prior))
    found = _distances(cells, groups)
    found = materialize(found.union(found.select("lang", "b", "a", "apart", "seen")))
    one = groups.select("lang", F.col("source").alias("a"), "n_terms", F.col("p_none").alias("p_a"))
    two = groups.select("lang", F.col("source").alias("b"), F.col("p_none").alias("p_b"))
    pairs = one.join(two, "lang").where("a <> b").join(found, ["lang", "a", "b"], "left")
    unseen = F.col("n_terms") - F.coalesce("seen", F.lit(0))
    value = F.coalesce("apart", F.lit(0)) + F.coalesce(unseen * F.abs(F.col("p_a") - F.col("p_b")), F.lit(0))
    pairs = pairs.select("lang", F.col("a").alias("source"), F.lit("pair").alias("part"), F.col("b").alias("item"), value.alias("value"))

    excess = (F.col("p") - _share("n_lang", "lang_total", prior)).alias("value")
    terms = cells.select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), excess).where("value > 0")
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    ranked = lambda rows: rows.withColumn("rank", F.row_number().over(order))
    return ranked(pairs).union(ranked(terms).where(F.col("rank") <= top))
