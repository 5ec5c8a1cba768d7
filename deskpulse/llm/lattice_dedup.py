"""Near-duplicate embeddings by hashing to points of the E8 lattice.

Random projections take a direction to a few eight-dimensional vectors, and
each of these to its nearest point of the E8 lattice, the densest packing in
eight dimensions.  Vectors with the same points share a cell.  A vector is
also filed under the neighbouring cells it is closest to, so that near
vectors meet although a border lies between them, and several tables of other
projections catch the rest.  Vectors of a cell are compared exactly.
"""

from __future__ import annotations

import hashlib
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from deskpulse.llm.components import components
from deskpulse.llm.words import mix
from deskpulse.operators.reuse import materialize

TABLES = 8
PARTS = 2  # lattice points that make a cell
PROBES = 1  # neighbouring cells per table
# Spread of a projected coordinate in units of the lattice, whatever the length of the vectors: near ones are well
# inside a cell, others far apart.
SPREAD = 0.625
BLOCK = 512  # vectors of a cell compared at a time


@cache
def _roots() -> np.ndarray:
    """The 240 shortest vectors of E8, from a point to its neighbours."""
    pairs = [(i, j, a, b) for i in range(8) for j in range(i) for a in (-1, 1) for b in (-1, 1)]
    whole = np.zeros((len(pairs), 8))
    for row, (i, j, a, b) in zip(whole, pairs):
        row[[i, j]] = a, b
    signs = 1 - 2 * (np.arange(256)[:, None] >> np.arange(8) & 1)
    return np.concatenate([whole, signs[signs.prod(1) > 0] / 2])


def nearest_points(vectors: np.ndarray) -> np.ndarray:
    """The nearest E8 point of each eight-dimensional vector."""
    best = []
    for shift in (0.0, 0.5):
        moved = vectors - shift
        point = np.rint(moved)
        # Whole coordinates must have an even sum; else the one rounded furthest goes the other way.
        odd = np.flatnonzero(point.sum(1) % 2)
        off = moved[odd] - point[odd]
        worst = np.abs(off).argmax(1)
        point[odd, worst] += np.where(off[np.arange(len(odd)), worst] >= 0, 1, -1)
        best.append(point + shift)
    nearer = ((vectors - best[0]) ** 2).sum(1) <= ((vectors - best[1]) ** 2).sum(1)
    return np.where(nearer[:, None], best[0], best[1])


def _keys(points: np.ndarray, name: int) -> np.ndarray:
    """A number for the points of each row; equal points under another ``name`` get another one."""
    key = np.full(len(points), name, np.uint64)
    for column in (2 * points).astype(np.int64).reshape(len(points), -1).T:
        key = mix(key + column.view(np.uint64))
    return key


def cells(directions: np.ndarray) -> np.ndarray:
    """Cells of unit vectors: per table its own and the nearest neighbouring ones."""
    rng = np.random.default_rng(directions.shape[1])
    out = []
    for table in range(TABLES):
        plane = rng.normal(size=(directions.shape[1], 8 * PARTS)) * SPREAD
        spots = (directions @ plane).reshape(-1, 8)
        points = nearest_points(spots)
        gain = ((spots - points) @ _roots().T).reshape(len(directions), -1)
        points = points.reshape(len(directions), PARTS, 8)
        # Vectors of different lengths never share a cell.
        name = directions.shape[1] * TABLES + table
        out.append(_keys(points, name))
        for probe in np.argsort(-gain, axis=1)[:, :PROBES].T:
            moved = points.copy()
            moved[np.arange(len(points)), probe // 240] += _roots()[probe % 240]
            out.append(_keys(moved, name))
    return np.stack(out, axis=1).view(np.int64)


VECTORS = [
    T.StructField("id", T.LongType()),
    T.StructField("label", T.StringType()),
    T.StructField("digest", T.BinaryType()),
    T.StructField("direction", T.ArrayType(T.DoubleType())),
    T.StructField("cells", T.ArrayType(T.LongType())),
]


def _directions(batches):
    """Unit vectors and their cells; vectors without a direction are left out."""
    for batch in batches:
        vectors = batch.column(2)
        sizes = np.array([len(v) if v.is_valid else 0 for v in vectors], np.int64)
        for size in np.unique(sizes[sizes > 0]).tolist():
            rows = np.flatnonzero(sizes == size)
            # Missing components become NaN.
            values = vectors.take(pa.array(rows)).flatten().to_numpy(zero_copy_only=False).astype(np.float64)
            values = values.reshape(-1, size)
            with np.errstate(over="ignore", invalid="ignore"):
                values = values / np.abs(values).max(1, initial=0, keepdims=True)  # no overflow in the squares
                values = values / np.sqrt((values**2).sum(1, keepdims=True))
            fine = np.isfinite(values).all(1)
            rows, values = pa.array(rows[fine]), values[fine]
            if len(rows):
                lists = lambda a, kind: pa.array(list(a), pa.list_(kind))
                digests = [hashlib.blake2b(v.tobytes(), digest_size=16).digest() for v in values]
                columns = [batch.column(0).take(rows), batch.column(1).take(rows), pa.array(digests, pa.binary())]
                columns += [lists(values, pa.float64()), lists(cells(values), pa.int64())]
                yield pa.RecordBatch.from_arrays(columns, names=[f.name for f in VECTORS])


def _compare(least: float):
    """Links of a block of a cell, or between two blocks: how many each vector has, and whom it belongs to."""

    def compare(group: pa.Table) -> pa.Table:
        group = group.sort_by("id")
        ids, copies = group["id"].to_numpy(), group["copies"].to_numpy()
        matrix = lambda name: np.stack(group[name].to_numpy())
        vectors, homes = matrix("direction"), matrix("cells").reshape(len(ids), TABLES, -1)
        side = group["side"].to_numpy()
        linked = vectors @ vectors.T >= least
        if group["low"][0] != group["high"][0]:
            linked &= side[:, None] != side  # within a block they have been compared
        np.fill_diagonal(linked, False)

        # Vectors that share several cells count their link in the least of them.
        a, b = np.nonzero(linked)
        first = np.full(len(a), np.iinfo(np.int64).max)
        for table in range(TABLES):
            for own in homes[:, table].T:
                same = (own[a, None] == homes[b, table]).any(1)
                first = np.where(same, np.minimum(first, own[a]), first)
        here = first == group["cell"][0].as_py()
        links = np.bincount(a[here], copies[b[here]], minlength=len(ids)).astype(np.int64)

        heads = np.arange(len(ids))
        while True:
            nearer = np.minimum(heads, np.where(linked, heads, len(ids)).min(1, initial=len(ids)))
            if (nearer == heads).all():
                break
            heads = nearer
        told = linked.any(1)
        return pa.table({"id": ids[told], "links": links[told], "head": ids[heads][told]})

    return compare


def near_vectors(
    vectors: DataFrame,
    vec_id: str = "vec_id",
    embedding: str = "embedding",
    label: str | None = "label",
    similarity: float = 0.98,
) -> DataFrame:
    """Groups of vectors linked by a cosine of ``similarity`` or more.

    Returns a row per vector: ``vec_id``, ``n_links`` (other vectors linked to
    it directly), ``component_id`` (least id of its group) and ``kept``, true
    for that one vector.  Only vectors of the same ``label`` are compared (all
    of them, with ``None``).  A vector links with nothing if its label or the
    vector itself is null, it is zero, or it holds a null or non-finite
    component; nor do vectors of different lengths link.  Ids are integers
    and unique.  Cosines are exact; pairs just above the bound are missed
    with a probability below one in a thousand.
    """
    given = F.lit("") if label is None else vectors[label].cast("string")
    rows = vectors.select(
        vectors[vec_id].cast("long").alias("id"), given.alias("label"), vectors[embedding].cast("array<double>").alias("v")
    )
    usable = rows.where("id is not null and label is not null and v is not null")
    # Equal directions are one entry with a number of copies.
    placed = materialize(usable.mapInArrow(_directions, T.StructType(VECTORS)))
    firsts = materialize(
        placed.groupBy("label", "digest").agg(
            F.min(F.struct("id", "cells", "direction")).alias("first"), F.count(F.lit(1)).alias("copies")
        )
    ).select("label", "digest", "first.*", "copies")

    members = firsts.select(F.explode("cells").alias("cell"), "label", "id")
    shared = members.groupBy("cell", "label").agg(
        F.count(F.lit(1)).alias("n"), F.bit_xor(F.xxhash64("id")).alias("who"), F.min("id").alias("least")
    )
    # Cells with the same vectors are compared once, in the least of them.
    shared = shared.where("n > 1").groupBy("label", "n", "who", "least").agg(F.min("cell").alias("cell"))
    entries = members.join(materialize(shared.select("cell", "label", "n")), ["cell", "label"])

    # Every pair of blocks of a cell meets in one group.
    blocks = F.ceil(F.col("n") / BLOCK).cast("int")
    entries = entries.withColumn("mine", F.pmod(F.xxhash64("id"), blocks).cast("int"))
    entries = entries.select("*", F.explode(F.sequence(F.lit(0), blocks - 1)).alias("other")).select(
        "cell", "label", "id", F.least("mine", "other").alias("low"), F.greatest("mine", "other").alias("high"),
        (F.col("mine") > F.col("other")).cast("int").alias("side"),
    )
    compared = entries.join(firsts.select("id", "cells", "direction", "copies"), "id").groupBy("cell", "label", "low", "high")
    found = materialize(compared.applyInArrow(_compare(similarity), "id long, links long, head long"))

    counts = found.groupBy("id").agg(F.sum("links").alias("links"))
    groups = components(found.select(F.col("id").alias("a"), F.col("head").alias("b")))
    result = firsts.select("label", "digest", "id", "copies").join(counts, "id", "left")
    result = result.join(groups, F.col("id") == F.col("node"), "left")
    result = materialize(
        result.select(
            "label",
            "digest",
            (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
            F.coalesce("component", "id").alias("group"),
        )
    )
    known = placed.select("id", "label", "digest").join(result, ["label", "digest"]).select("id", "n_links", "group")
    component = F.coalesce("group", "id")
    return rows.select("id").join(materialize(known), "id", "left").select(
        F.col("id").alias(vec_id),
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        component.alias("component_id"),
        F.coalesce(F.col("id") == component, F.lit(False)).alias("kept"),
    )
