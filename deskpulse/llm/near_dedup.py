"""Near-duplicate documents by circulant MinHash and exact comparison.

A document is the set of its five-word shingles.  Two permutations make the
whole signature: one scatters the shingles over a circle of places, the other,
shifted along the circle by one place more for each coordinate, ranks them;
each coordinate is the least rank.  Documents that agree on a band of
coordinates share a bucket, and documents of a bucket are compared on their
full sets.

Groups of copies may hold a large part of the corpus.  Equal sets are one
entry from the start.  A bucket is compared in blocks of bounded size, which
join most of a group at once; afterwards only documents that are still apart
from the bulk of their bucket are compared with its other blocks.
"""

from __future__ import annotations

import hashlib
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from deskpulse.llm.batches import texts_of, with_text_columns
from deskpulse.llm.components import components
from deskpulse.llm.pieces import gather
from deskpulse.llm.words import mix, shingle_hashes, split_words
from deskpulse.operators.reuse import materialize

SHINGLE_WORDS = 5
# Pairs at similarity 0.75 meet in a bucket with probability 0.999.
BANDS, BAND_ROWS = 25, 5
CIRCLE = 1 << 22
BLOCK = 256  # documents compared in one task at a time

SKETCH = [
    T.StructField("n_shingles", T.LongType()),
    T.StructField("digest", T.BinaryType()),
    T.StructField("bands", T.ArrayType(T.LongType())),
]
LINKS = "a long, b long"


def shingle_sets(texts: pa.Array) -> list[np.ndarray]:
    """Sorted distinct shingle hashes of each text; fewer words than a shingle are one shingle."""
    words = split_words(pc.ascii_lower(texts))
    hashes = words.hashes()
    full = shingle_hashes(hashes, SHINGLE_WORDS)
    sets = []
    for start, end in zip(words.starts[:-1].tolist(), words.starts[1:].tolist()):
        n = end - start
        sets.append(np.unique(full[start : end - SHINGLE_WORDS + 1] if n >= SHINGLE_WORDS else shingle_hashes(hashes[start:end], n)[: n > 0]))
    return sets


@cache
def _ranks() -> np.ndarray:
    """The ranking permutation, as seen from each place of the circle for all shifts."""
    order = np.random.default_rng(20).permutation(CIRCLE).astype(np.uint32)
    shifts = BANDS * BAND_ROWS
    return np.lib.stride_tricks.sliding_window_view(np.append(order, order[: shifts - 1]), shifts)


def band_keys(shingles: np.ndarray) -> np.ndarray:
    """One key per band of the signature of a non-empty set."""
    # The hash is the scattering permutation; its upper bits are the place on the circle.
    places = (shingles >> np.uint64(42)).astype(np.int64)
    parts = [_ranks()[places[i : i + 8192]].min(0) for i in range(0, len(places), 8192)]
    rows = np.min(parts, axis=0).reshape(BANDS, BAND_ROWS).astype(np.uint64)
    key = np.arange(BANDS, dtype=np.uint64)
    for i in range(BAND_ROWS):
        key = mix(key + rows[:, i])
    return key.view(np.int64)


def _sketch(texts: pa.Array) -> list[pa.Array]:
    sets = shingle_sets(texts)
    return [
        pa.array([len(s) for s in sets], pa.int64()),
        pa.array([hashlib.blake2b(s.tobytes(), digest_size=16).digest() if len(s) else None for s in sets], pa.binary()),
        pa.array([band_keys(s) if len(s) else None for s in sets], pa.list_(pa.int64())),
    ]


def link_sets(sets: list[np.ndarray], groups: np.ndarray, percent: int) -> np.ndarray:
    """Joins groups of sets that have similar members, and returns the new group of each set.

    Every pair of sets in different groups is compared, unless a link found
    before has joined them.
    """
    groups = groups.copy()
    sizes = np.array([len(s) for s in sets], np.int64)
    starts = np.cumsum(sizes) - sizes
    distinct, codes = np.unique(np.concatenate(sets), return_inverse=True)
    mark = np.zeros(len(distinct), bool)
    for i in range(len(sets) - 1):
        # Sets of very different sizes cannot be similar.
        fits = 100 * np.minimum(sizes, sizes[i]) >= percent * np.maximum(sizes, sizes[i])
        fits[: i + 1] = False
        others = np.flatnonzero(fits & (groups != groups[i]))
        if not len(others):
            continue
        mine = codes[starts[i] : starts[i] + sizes[i]]
        mark[mine] = True
        theirs, bounds = gather(codes, starts[others], sizes[others])
        shared = np.add.reduceat(mark[theirs].astype(np.int64), bounds[:-1])
        mark[mine] = False
        linked = others[100 * shared >= percent * (sizes[others] + sizes[i] - shared)]
        groups[np.isin(groups, groups[linked])] = groups[i]
    return groups


def _link_block(percent: int):
    """Links every document of a block to the least one of its group there."""

    def link(block: pa.Table) -> pa.Table:
        block = block.sort_by("id")
        ids, before = block["id"].to_numpy(), block["component"].to_numpy()
        _, start = np.unique(before, return_inverse=True)
        after = link_sets(shingle_sets(block["text"].combine_chunks()), start, percent)
        _, first, which = np.unique(after, return_index=True, return_inverse=True)
        heads = ids[first][which]
        new = heads != ids
        return pa.table({"a": ids[new], "b": heads[new]})

    return link


def _blocks(count: str):
    return F.ceil(F.col(count) / BLOCK)


def similar_links(entries: DataFrame, texts: DataFrame, percent: int) -> DataFrame:
    """Links ``a``-``b`` that join all similar documents of each bucket.

    ``entries`` has a row per ``bucket`` and document ``id`` with the bucket's
    size ``n``; ``texts`` has ``id`` and ``text``.
    """
    link = _link_block(percent)

    def compare(rows: DataFrame, *keys: str) -> DataFrame:
        needed = texts_of(texts, materialize(rows.select("id").distinct()))
        return rows.join(needed, "id").select(*keys, "id", "component", "text").groupBy(*keys).applyInArrow(link, LINKS)

    in_block = entries.select("bucket", F.pmod(F.xxhash64("id"), _blocks("n")).alias("block"), "id", F.col("id").alias("component"))
    links = materialize(compare(in_block, "bucket", "block"))
    large = materialize(entries.where(F.col("n") > BLOCK))
    if large.isEmpty():
        return links
    # The bulk of a large bucket is one component by now.  Whatever is not in it meets every block.
    found = materialize(components(links))
    large = large.join(found.withColumnRenamed("node", "id"), "id", "left")
    large = materialize(large.withColumn("component", F.coalesce("component", "id")))
    sizes = large.groupBy("bucket", "component").agg(F.count(F.lit(1)).alias("size"))
    bulk = materialize(
        sizes.groupBy("bucket").agg(F.max(F.struct("size", "component")).alias("bulk"), F.sum("size").alias("all"))
    ).select("bucket", F.col("bulk.component").alias("bulk"), (F.col("all") - F.col("bulk.size")).alias("apart"))
    split = materialize(large.join(bulk.where("apart > 0"), "bucket"))
    every = lambda count: F.explode(F.sequence(F.lit(0), _blocks(count) - 1))
    mine = lambda count: F.pmod(F.xxhash64("id"), _blocks(count))
    stay = split.select("bucket", mine("n").alias("block"), every("apart").alias("part"), "id", "component")
    visit = split.where("component <> bulk").select(
        "bucket", every("n").alias("block"), mine("apart").alias("part"), "id", "component"
    )
    return links.union(compare(materialize(stay.union(visit).distinct()), "bucket", "block", "part"))


def near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", similarity: float = 0.75) -> DataFrame:
    """Groups of documents that are linked by similarity of their shingle sets.

    Returns a row per document: ``doc_id``, ``n_shingles`` (size of its set),
    ``component_id`` (least id of its group) and ``kept``, true for that one
    document.  Documents are linked when the shared part of their sets is at
    least ``similarity`` (in whole percent) of both together.  Words are runs
    of other than ASCII white space, A-Z in lower case.  Texts without words,
    null included, link with nothing.  Ids are integers and unique; a row
    without one is compared with nothing and takes the group of an equal text.
    """
    percent = round(100 * similarity)
    rows = docs.select(docs[doc_id].cast("long").alias("id"), docs[text].cast("string").alias("text"))
    sketches = materialize(with_text_columns(rows, "text", SKETCH, _sketch, ["id"]))
    sets = sketches.where("digest is not null and id is not null").groupBy("digest")
    sets = materialize(sets.agg(F.min(F.struct("id", "bands")).alias("first")).select("digest", "first.*"))

    members = sets.select(F.explode("bands").alias("bucket"), "id")
    buckets = members.groupBy("bucket").agg(
        F.count(F.lit(1)).alias("n"), F.bit_xor(F.xxhash64("id")).alias("who"), F.min("id").alias("least")
    )
    # Copies meet in many bands; buckets of the same documents are compared once.
    buckets = buckets.where("n > 1").groupBy("n", "who", "least").agg(F.min("bucket").alias("bucket"))
    entries = materialize(members.join(materialize(buckets.select("bucket", "n")), "bucket"))
    found = components(similar_links(entries, rows, percent))

    found = sets.select("digest", "id").join(found, F.col("id") == F.col("node"), "left")
    found = materialize(found.select("digest", F.coalesce("component", "id").alias("group")))
    component = F.coalesce("group", "id")
    return sketches.join(found, "digest", "left").select(
        F.col("id").alias(doc_id),
        "n_shingles",
        component.alias("component_id"),
        F.coalesce(F.col("id") == component, F.lit(False)).alias("kept"),
    )
