"""Near-duplicate vectors by an epsilon grid order join.

Unit vectors within the wanted cosine lie within a distance epsilon. All vectors
are sorted by their cells, epsilon wide, in a grid over the leading principal
axes, and cut into blocks of neighbours. Two blocks whose bounding boxes are more
than epsilon apart cannot hold a pair and are skipped; the others are joined by
halving both until the halves are small or provably distant.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.llm.components import connected_components
from blotter.session import cut_lineage

#: Vectors of one block, and of the halves that are compared outright.
BLOCK = 512
SMALL = 64
#: Principal axes that order the vectors, and the most vectors they are fitted on.
AXES = 6
FIT_ROWS = 5_000


def unit_vector(values: list[float | None] | None) -> np.ndarray | None:
    """The vector at length 1 in double precision; None if it is missing, zero or
    holds a missing or non-finite component."""
    if not values or None in values:
        return None
    vector = np.array(values, np.float64)
    size = np.abs(vector).max()
    if not np.isfinite(size) or not size:
        return None
    vector = vector / size  # keeps the squares of tiny and huge values in range
    return vector / np.sqrt(vector @ vector)


def _units(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [None if v is None else v.tobytes() for v in map(unit_vector, batch.column(2).to_pylist())]
        yield pa.record_batch([*batch.columns[:2], pa.array(found, pa.binary())], ["vec_id", "label", "unit"])


def principal_axes(units: DataFrame) -> dict[int, np.ndarray]:
    """Leading principal axes for each vector length in bytes, from a sample of at
    most ``FIT_ROWS`` vectors. Any orthonormal axes give the same result; better
    ones skip more blocks."""
    sample = units.select("unit").orderBy(F.xxhash64("unit")).limit(FIT_ROWS).collect()
    axes = {}
    for size in {len(r[0]) for r in sample}:
        rows = np.array([np.frombuffer(r[0]) for r in sample if len(r[0]) == size])
        axes[size] = np.linalg.eigh(np.cov(rows.T, bias=True).reshape(size // 8, -1))[1][:, ::-1][:, :AXES]
    return axes


def _placed(axes: dict[int, np.ndarray], epsilon: float):
    """Add each vector's coordinates on the axes and its grid cells."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            places = []
            for unit in batch.column(3).to_pylist():
                basis = axes.get(len(unit))
                own = np.frombuffer(unit)
                places.append((own @ basis if basis is not None else own[:AXES]).tolist())
            cells = [[int(np.floor(x / epsilon)) for x in p] for p in places]
            yield pa.record_batch(
                [*batch.columns, pa.array(places, pa.list_(pa.float64())), pa.array(cells, pa.list_(pa.int32()))],
                ["key", "label", "copies", "unit", "place", "cells"],
            )

    return run


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pack runs of sorted rows with one label and vector length into blocks."""
    names = ["label", "dims", "block", "ids", "copies", "units", "places", "low", "high"]
    kinds = [None, pa.int32(), pa.int64(), *[pa.binary()] * 4, *[pa.list_(pa.float64())] * 2]
    number, held, kind = TaskContext.get().partitionId() << 32, [], None

    def packed() -> tuple:
        nonlocal number
        number += 1
        places = np.array([r[3] for r in held])
        return (
            *kind, number, np.array([r[0] for r in held], np.int64).tobytes(),
            np.array([r[1] for r in held], np.int64).tobytes(), b"".join(r[2] for r in held), places.tobytes(),
            places.min(0).tolist(), places.max(0).tolist(),
        )

    def table(rows: list[tuple], label: pa.DataType) -> pa.RecordBatch:
        return pa.record_batch(
            [pa.array([r[i] for r in rows], k or label) for i, k in enumerate(kinds)], names
        )

    label = None
    for batch in batches:
        rows, label = [], batch.schema.field("label").type
        columns = (batch.column(n).to_pylist() for n in ("label", "key", "copies", "unit", "place"))
        for name, *row in zip(*columns, strict=True):
            own = (name, len(row[2]) // 8)
            if held and (own != kind or len(held) == BLOCK):
                rows.append(packed())
                held = []
            kind = own
            held.append(row)
        yield table(rows, label)
    if held:
        yield table([packed()], label)


def _near_pairs(a: np.ndarray, b: np.ndarray, x: np.ndarray, y: np.ndarray, cosine: float, epsilon: float):
    """Yield (rows of a, rows of b, matrix of links) of the parts that are not
    provably distant; x and y are the places of a and b."""

    def join(i: int, j: int, k: int, m: int) -> Iterator[tuple[slice, slice, np.ndarray]]:
        p, q = x[i:j], y[k:m]
        gap = np.maximum(0, np.maximum(p.min(0) - q.max(0), q.min(0) - p.max(0)))
        if gap @ gap > epsilon * epsilon:
            return
        if max(j - i, m - k) <= SMALL:
            yield slice(i, j), slice(k, m), a[i:j] @ b[k:m].T >= cosine
        elif j - i >= m - k:
            yield from join(i, (i + j) // 2, k, m)
            yield from join((i + j) // 2, j, k, m)
        else:
            yield from join(i, j, k, (k + m) // 2)
            yield from join(i, j, (k + m) // 2, m)

    yield from join(0, len(a), 0, len(b))


def _links(cosine: float, epsilon: float):
    """For rows of two blocks each: per vector its links in the other block, and the
    smallest vector of the two blocks that it reaches."""

    def read(row: dict, side: str) -> tuple[np.ndarray, ...]:
        ids = np.frombuffer(row[f"ids_{side}"], np.int64)
        return (
            ids, np.frombuffer(row[f"copies_{side}"], np.int64),
            np.frombuffer(row[f"units_{side}"]).reshape(len(ids), -1),
            np.frombuffer(row[f"places_{side}"]).reshape(len(ids), -1),
        )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                (ids, copies, a, x), (others, other_copies, b, y) = read(row, "a"), read(row, "b")
                own = row["block_a"] == row["block_b"]
                links = np.zeros((len(ids), len(others)), bool)
                for i, j, found in _near_pairs(a, b, x, y, cosine, epsilon):
                    links[i, j] = found
                if own:
                    np.fill_diagonal(links, False)
                    links |= links.T
                if not links.any():
                    continue
                reach, back = ids.copy(), others.copy()
                while True:
                    new = np.minimum(reach, np.where(links, back, reach[:, None]).min(1))
                    old, back = back, np.minimum(back, np.where(links, new[:, None], back).min(0))
                    if (new == reach).all() and (old == back).all():
                        break
                    reach = new
                sides = [(ids, links @ other_copies, reach)]
                if not own:
                    sides.append((others, copies @ links, back))
                for vectors, counts, root in sides:
                    some = counts > 0
                    yield pa.record_batch(
                        [pa.array(vectors[some]), pa.array(counts[some]), pa.array(root[some])],
                        ["key", "links", "root"],
                    )

    return run


def near_duplicate_vectors(vectors: DataFrame, cosine: float = 0.98) -> DataFrame:
    """Links and components among the rows of ``vectors(vec_id, embedding, label)``.

    Rows with equal labels are linked from ``cosine`` on. A row with no label, no
    vector, a zero vector or a missing or non-finite component is linked with
    nothing; so are vectors of different lengths. Returns ``vec_id, n_links,
    component_id, kept``: equal vectors are compared as one and counted as many.
    ``component_id`` is the smallest id of the component, NULL if none of its rows
    has one. Exactly one row of each component is kept, one with that id. Ids may
    be missing or repeated: rows are told apart by a key of their own.
    """
    epsilon = float(np.sqrt(2 - 2 * cosine)) + 1e-9
    label = vectors.schema["label"].dataType.simpleString()
    units = cut_lineage(
        vectors.select("vec_id", "label", "embedding")
        .mapInArrow(_units, f"vec_id long, label {label}, unit binary")
        .withColumn("row", F.monotonically_increasing_id()),
        "units",
    )
    usable = units.where("label is not null and unit is not null")
    single = cut_lineage(
        usable.groupBy("label", "unit").agg(
            F.min(F.struct(F.isnull("vec_id").alias("unnamed"), "vec_id", "row")).alias("first"),
            F.count("*").alias("copies"),
        ).select(F.col("first.row").alias("key"), "label", "copies", "unit", "first"),
        "distinct",
    )
    places = single.drop("first").mapInArrow(
        _placed(principal_axes(single), epsilon),
        f"key long, label {label}, copies long, unit binary, place array<double>, cells array<int>",
    )
    order = ["label", F.length("unit"), "cells", "key"]
    blocks = cut_lineage(
        places.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(
            _blocks,
            f"label {label}, dims int, block long, ids binary, copies binary, units binary, places binary, "
            "low array<double>, high array<double>",
        ),
        "blocks",
    )
    pairs = _block_pairs(blocks, epsilon)
    content = ("ids", "copies", "units", "places")
    a, b = (
        blocks.select(F.col("block").alias(f"block_{s}"), *(F.col(c).alias(f"{c}_{s}") for c in content)) for s in "ab"
    )
    links = cut_lineage(
        pairs.join(a, "block_a").join(b, "block_b").mapInArrow(
            _links(cosine, epsilon), "key long, links long, root long"
        ),
        "links",
    )
    labels = connected_components(links.select(F.col("key").alias("a"), F.col("root").alias("b")))
    counts = links.groupBy("key").agg(F.sum("links").alias("links"))
    reached = labels.select(F.col("node").alias("key"), F.col("label").alias("component"))
    firsts = reached.join(single.select("key", "first"), "key").groupBy("component").agg(F.min("first").alias("kept"))
    found = single.join(counts, "key", "left").join(reached, "key", "left").join(firsts, "component", "left")
    found = found.select(
        F.col("label").alias("l"), F.col("unit").alias("u"), F.coalesce(F.col("links"), F.lit(0)).alias("links"),
        F.coalesce("kept", "first").alias("first"), "copies",
    )
    return units.join(found, (F.col("label") == F.col("l")) & (F.col("unit") == F.col("u")), "left").select(
        "vec_id",
        F.coalesce(F.col("links") + F.col("copies") - 1, F.lit(0)).alias("n_links"),
        F.when(F.isnotnull("first"), F.col("first.vec_id")).otherwise(F.col("vec_id")).alias("component_id"),
        F.coalesce(F.col("first.row") == F.col("row"), F.lit(True)).alias("kept"),
    )


def _block_pairs(blocks: DataFrame, epsilon: float) -> DataFrame:
    """Pairs of blocks (each with itself too) whose boxes are within ``epsilon``."""
    boxes = blocks.select("label", "dims", "block", "low", "high")

    def cells(spare: float):
        return F.explode(F.sequence(
            F.floor((F.col("low")[0] - spare) / epsilon), F.floor((F.col("high")[0] + spare) / epsilon)
        ))

    a = boxes.withColumn("cell", cells(0.0)).alias("a")
    b = boxes.withColumn("cell", cells(epsilon)).alias("b")
    gaps = (
        "aggregate(zip_with(zip_with(a.low, b.high, (x, y) -> x - y), zip_with(b.low, a.high, (x, y) -> x - y), "
        "(x, y) -> greatest(0D, x, y)), 0D, (s, x) -> s + x * x)"
    )
    return a.join(b, F.expr(
        "a.label = b.label and a.dims = b.dims and a.cell = b.cell and a.block <= b.block "
        f"and {gaps} <= {epsilon * epsilon!r}D"
    )).select(F.col("a.block").alias("block_a"), F.col("b.block").alias("block_b")).distinct()


def vector_duplicates(spark: SparkSession, tables: str) -> DataFrame:
    """Near-duplicates among all rows of the ``embeddings`` table."""
    return near_duplicate_vectors(spark.read.parquet(f"{tables}/embeddings.parquet"))
