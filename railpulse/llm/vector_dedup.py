"""Near-duplicate vectors: spherical k-means cells, compared in pairs of large blocks.

Every vector is at home in the cell of its nearest centre and also visits cells whose
centres are almost as near, so that a pair on a border still meets. Blocks hold
neighbouring cells. Each pair of blocks meets in one task, so a vector moves once a
block, however many cells it visits, and a task sends on one row a vector, never its pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from railpulse.llm.components import connected_components
from railpulse.llm.storage import stored

# Centres are fitted on about this many vectors, picked by a hash of their id.
FITTED_VECTORS = 20_000
VECTORS_PER_CELL = 1000
MOST_CELLS = 1000
# Vectors are dealt into this many blocks, or more where a block would outgrow its bytes.
BLOCKS = 8
BLOCK_BYTES = 32 << 20
# Cosines that a task holds at once.
PRODUCTS = 4_000_000


def visiting_margin(cosine: float) -> float:
    """How much nearer, along the line between two centres, its home may be for a vector to visit a cell.

    Linked unit vectors lie at most ``sqrt(2 - 2 * cosine)`` apart. If their homes
    differ, the border between the two cells cuts that distance, so one of them is within
    half of it from the border and visits the other: no pair is lost.
    """
    return (2 - 2 * cosine) ** 0.5 / 2 + 1e-9


def _usable(batches: Iterator[pa.RecordBatch], kind: type) -> Iterator[pa.RecordBatch]:
    """Components as bytes of their own type; vectors without a direction are left out."""
    for batch in batches:
        ids, vectors = [], []
        for vec_id, vector in zip(batch.column("vec_id").to_pylist(), batch.column("embedding").to_pylist(), strict=True):
            if vector and None not in vector:
                values = np.array(vector, kind)
                if np.isfinite(values).all() and values.any():
                    ids.append(vec_id)
                    vectors.append(values.tobytes())
        yield pa.RecordBatch.from_pydict({"vec_id": pa.array(ids, pa.int64()), "vector": pa.array(vectors, pa.binary())})


def unit_vectors(vectors: list[bytes], kind: type) -> np.ndarray:
    """Unit vectors in double precision, from components of one length."""
    values = np.frombuffer(b"".join(vectors), kind).reshape(len(vectors), -1).astype(np.float64)
    values /= np.abs(values).max(axis=1, keepdims=True)
    values /= np.linalg.norm(values, axis=1, keepdims=True)
    return values


def spherical_kmeans(units: np.ndarray, cells: int, rounds: int = 8) -> np.ndarray:
    """Unit centres; an empty cell keeps its last centre."""
    centres = units[np.random.default_rng(3).choice(len(units), min(cells, len(units)), replace=False)]
    for _ in range(rounds):
        nearest = (units @ centres.T).argmax(axis=1)
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, units)
        norms = np.linalg.norm(sums, axis=1, keepdims=True)
        centres = np.where(norms > 0, sums / np.where(norms > 0, norms, 1), centres)
    return centres


def _at_home(batches: Iterator[pa.RecordBatch], centres: dict[int, np.ndarray], kind: type) -> Iterator[pa.RecordBatch]:
    """Every vector with its length and home cell; a length without centres has one cell."""
    for batch in batches:
        vectors = batch.column("vector").to_pylist()
        lengths = np.array([len(v) for v in vectors], np.int32) // np.dtype(kind).itemsize
        cells = np.zeros(len(vectors), np.int32)
        for length in set(lengths.tolist()) & centres.keys():
            same = np.flatnonzero(lengths == length)
            cells[same] = (unit_vectors([vectors[i] for i in same], kind) @ centres[length].T).argmax(axis=1)
        yield pa.RecordBatch.from_pydict(
            {"length": lengths, "cell": cells, "vec_id": batch.column("vec_id"), "vector": batch.column("vector")}
        )


def _visits(units: np.ndarray, homes: np.ndarray, cells: np.ndarray, centres: np.ndarray, margin: float) -> np.ndarray:
    """Which of ``cells`` every vector visits, its home included."""
    visits = np.zeros((len(units), len(cells)), bool)
    for home in np.unique(homes):
        here = np.flatnonzero(homes == home)
        across = centres[home] - centres[cells]
        reach = margin * np.linalg.norm(across, axis=1)
        for some in np.array_split(here, 1 + len(here) * len(cells) // PRODUCTS):
            visits[some] = units[some] @ across.T <= reach
    return visits


def _join(roots: np.ndarray, x: np.ndarray, y: np.ndarray) -> None:
    """Give the groups of each linked pair one root, the smallest of theirs."""
    while True:
        one, other = roots[x], roots[y]
        apart = one != other
        if not apart.any():
            return
        x, y, one, other = x[apart], y[apart], one[apart], other[apart]
        np.minimum.at(roots, np.maximum(one, other), np.minimum(one, other))
        while (roots[roots] != roots).any():
            roots[:] = roots[roots]


def _linked(table: pa.Table, centres: dict[int, np.ndarray], kind: type, cosine: float) -> pa.Table:
    """Links between two blocks, or inside one: per linked vector their number and one vector that its group shares.

    Visitors of a cell are compared with those at home there. A pair whose vectors visit
    each other's home is met twice and counts the first time.
    """
    units = unit_vectors(table["vector"].to_pylist(), kind)
    ids, homes, block = (table[name].to_numpy() for name in ("vec_id", "cell", "block"))
    own = centres.get(units.shape[1], units[:1])
    inside = table["first"][0] == table["second"][0]
    sides = [np.flatnonzero(block == table[name][0].as_py()) for name in ("first", "second")]
    cells = [np.unique(homes[side]) for side in sides]
    meetings = [(0, 0)] if inside else [(0, 1), (1, 0)]
    margin = visiting_margin(cosine)
    visits = {(g, r): _visits(units[sides[g]], homes[sides[g]], cells[r], own, margin) for g, r in meetings}
    n, roots = np.zeros(len(units), np.int64), np.arange(len(units))
    for g, r in meetings:
        for place, cell in enumerate(cells[r]):
            residents = np.flatnonzero(homes[sides[r]] == cell)
            guests = np.flatnonzero(visits[g, r][:, place])
            for some in np.array_split(guests, 1 + len(guests) * len(residents) // PRODUCTS):
                x, y = np.nonzero(units[sides[g][some]] @ units[sides[r][residents]].T >= cosine)
                x, y = some[x], residents[y]
                if inside or g == 1:
                    met_again = visits[r, g][y, np.searchsorted(cells[g], homes[sides[g][x]])]
                    new = ~met_again | (x < y) if inside else ~met_again
                    x, y = x[new], y[new]
                x, y = sides[g][x], sides[r][y]
                others = ids[x] != ids[y]
                x, y = x[others], y[others]
                n += np.bincount(x, minlength=len(n)) + np.bincount(y, minlength=len(n))
                _join(roots, x, y)
    met = n > 0
    return pa.table({"vec_id": ids[met], "n": n[met], "reached": ids[roots[met]]})


def near_duplicate_vectors(vectors: DataFrame, cosine: float = 0.95) -> DataFrame:
    """Groups of vectors linked by a cosine of at least ``cosine``.

    ``vectors`` needs a unique ``vec_id`` and ``embedding``; other columns are ignored,
    and so are rows without ``vec_id``.
    Returns per vector ``vec_id, n_links, component_id`` (the smallest ``vec_id``
    reachable by links, itself included) and ``kept`` (whether it represents its
    group). Exactly the pairs of at least the cosine are linked, and each counts
    once for both of its vectors. Null and zero vectors, and those with null
    or non-finite components, link with nothing; vectors link only within one length.
    """
    ids = vectors.where("vec_id IS NOT NULL").select(F.col("vec_id").cast("long"), "embedding")
    kind = np.float32 if ids.schema["embedding"].dataType.elementType == T.FloatType() else np.float64
    usable = stored(ids.mapInArrow(lambda b: _usable(b, kind), "vec_id long, vector binary"))
    step = max(1, usable.count() // FITTED_VECTORS)
    sample = usable.where(F.pmod(F.xxhash64("vec_id"), F.lit(step)) == 0).select("vector").toArrow()["vector"].to_pylist()
    centres = {}
    for size in {len(v) for v in sample}:
        same = unit_vectors([v for v in sample if len(v) == size], kind)
        centres[same.shape[1]] = spherical_kmeans(same, min(MOST_CELLS, 1 + len(same) * step // VECTORS_PER_CELL))
    homes = stored(
        usable.mapInArrow(lambda b: _at_home(b, centres, kind), "length int, cell int, vec_id long, vector binary")
    )
    same_length = Window.partitionBy("length")
    sizes = homes.groupBy("length", "cell").agg(F.count("*").alias("size")).select(
        "length", "cell", "size",
        (F.sum("size").over(same_length.orderBy("cell")) - F.col("size")).alias("before"),
        F.sum("size").over(same_length).alias("all"),
    )
    blocks = F.greatest(F.lit(BLOCKS), F.ceil(F.col("all") * F.col("length") * np.dtype(kind).itemsize / BLOCK_BYTES))
    # Cells follow each other through the blocks; a large one is spread over several.
    place = F.col("before") + F.pmod(F.xxhash64("vec_id"), F.col("size"))
    dealt = (
        homes.join(F.broadcast(sizes), ["length", "cell"])
        .select("length", "cell", "vec_id", "vector", blocks.alias("blocks"), F.floor(place * blocks / F.col("all")).alias("block"))
        .select("length", "cell", "vec_id", "vector", "block", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).alias("other"))
        .select(
            "length", "cell", "vec_id", "vector", "block",
            F.least("block", "other").alias("first"), F.greatest("block", "other").alias("second"),
        )
    )
    links = stored(
        dealt.groupBy("length", "first", "second")
        .applyInArrow(lambda table: _linked(table, centres, kind, cosine), "vec_id long, n long, reached long")
    )
    counts = links.groupBy("vec_id").agg(F.sum("n").alias("n_links"))
    components = connected_components(links.select(F.col("vec_id").alias("a"), F.col("reached").alias("b")))
    component = F.coalesce("component", "vec_id")
    return (
        ids.select("vec_id")
        .join(counts, "vec_id", "left")
        .join(components.withColumnRenamed("node", "vec_id"), "vec_id", "left")
        .select(
            "vec_id",
            F.coalesce("n_links", F.lit(0).cast("long")).alias("n_links"),
            component.alias("component_id"),
            (component == F.col("vec_id")).alias("kept"),
        )
    )
