"""Near-duplicate documents by an exact Jaccard join on word shingles.

The join is size-aware. Two sets that are similar enough share several of their
rarest shingles, so a *light* (small) set lists all pairs of its rarest
shingles and meets other light sets that list the same pair, which is selective.
For a *heavy* (large) set there would be too many pairs; it enters the inverted
lists of its single rarest shingles instead, where it also meets the light sets
near the boundary. The boundary is the size up to which writing the pairs costs
less than scanning the longer single lists, estimated from the corpus.

Only connections matter to the result, so a list of thousands of copies is not
expanded into pairs: its members are compared with one hub, and only sets that
remain unconnected in a shared list are compared with each other.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.llm.batches import portions
from blotter.llm.components import connected_components
from blotter.llm.hot_keys import join_spread
from blotter.llm.shingles import SHINGLE_WORDS, shingle_hashes
from blotter.session import cut_lineage

#: Cells of the tables by which tasks tell common shingles from rare ones, and texts
#: to compare from others: one byte each, whatever the size of the corpus.
CELLS = 1 << 24
_PAIR = np.uint64(0xC2B2AE3D27D4EB4F)
_CELL_SHIFT = np.uint64(40)
_BLOCK = 1 << 16
#: Reading one list entry costs this much of writing one.
READ_COST = 0.1
#: A heavy set must meet a partner in one list for every so many of its shingles.
SPAN = 16
#: Rounds in which unconnected sets are compared with one hub per list.
HUB_ROUNDS = 2
#: Members of one hub that a task compares.
HUB_SLICE = 2_000


def least_overlap(size: int, percent: int) -> int:
    """Shingles a set must share with any partner of ``percent`` similarity."""
    return -(-size * percent // 100)


def shared_entries(size: int, light: int) -> int:
    """Single lists in which a set meets any similar set at least. Asking for more
    than one makes a heavy set enter as many more lists, and spares it the
    comparison with texts that merely share a passage."""
    return 1 if size <= light else 1 + size // SPAN


def _signed(hashes: np.ndarray) -> pa.Array:
    return pa.array(hashes.view(np.int64))


def _set_id(shingles: np.ndarray) -> int:
    return xxhash.xxh3_64_intdigest(shingles.tobytes()) - (1 << 63)


def _profile(words: int):
    """Per document its set id and size, and per batch the shingles it repeats."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [shingle_hashes(t, words) for t in batch.column(1).to_pylist()]
            count = len(sets)
            yield pa.record_batch(
                [batch.column(0), batch.column(2), pa.array([_set_id(s) for s in sets], pa.int64()),
                 pa.array([len(s) for s in sets], pa.int64()), pa.nulls(count, pa.int64()), pa.nulls(count, pa.int64())],
                ["id", "text_hash", "set_id", "size", "shingle", "docs"],
            )
            found, docs = np.unique(np.concatenate(sets), return_counts=True) if sets else (np.empty(0), np.empty(0))
            often = docs > 1
            if often.any():
                none = pa.nulls(int(often.sum()), pa.int64())
                yield pa.record_batch(
                    [none.cast(batch.column(0).type), none, none, none, _signed(found[often]), pa.array(docs[often])],
                    ["id", "text_hash", "set_id", "size", "shingle", "docs"],
                )

    return run


def rarest(shingles: np.ndarray, frequency: np.ndarray, count: int) -> np.ndarray:
    """The first ``count`` of sorted shingles in the corpus-wide order: by the
    frequency class of their cell, then by hash."""
    return shingles[np.argsort(frequency[shingles >> _CELL_SHIFT], kind="stable")[:count]]


def frequency_classes(counts: DataFrame) -> np.ndarray:
    """Logarithmic frequency class of every cell, from ``counts(shingle, docs)``.

    Shingles that fall into one cell are counted together, which can only make
    a rare one look common.
    """
    return _cell_table(counts, "shingle", F.least(F.lit(255), F.ceil(8 * F.log2(F.sum("docs")))))


def _cell_table(rows: DataFrame, hash_col: str, value: Column) -> np.ndarray:
    """The aggregate ``value`` of the rows in every cell, 0 where there are none. Each
    task packs one block of the table, so the driver receives ``CELLS`` bytes at most."""
    cells = rows.groupBy(F.shiftrightunsigned(hash_col, int(_CELL_SHIFT)).alias("cell")).agg(
        value.cast("int").alias("value")
    )

    def packed(frame: pd.DataFrame) -> pd.DataFrame:
        block = np.zeros(_BLOCK, np.uint8)
        block[frame["cell"] % _BLOCK] = frame["value"]
        return pd.DataFrame({"block": [frame["cell"].iloc[0] // _BLOCK], "values": [block.tobytes()]})

    table = np.zeros(CELLS, np.uint8)
    blocks = cells.groupBy(F.expr(f"cell div {_BLOCK}")).applyInPandas(packed, "block long, values binary")
    for block, values in blocks.collect():
        table[block * _BLOCK : (block + 1) * _BLOCK] = np.frombuffer(values, np.uint8)
    return table


def _postings(words: int, percent: int, light: int, frequency: Broadcast):
    """Rows (key, set_id, size, place): the lists in which a set takes part, and how
    far down its rarest shingles the entry stands."""

    def entries(shingles: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        size = len(shingles)
        spare = size - least_overlap(size, percent)
        keys, places = [], []
        if size <= light:
            first = rarest(shingles, frequency.value, spare + 2)
            i, j = np.triu_indices(len(first), 1)
            low, high = np.minimum(first[i], first[j]), np.maximum(first[i], first[j])
            keys.append((low * _PAIR) ^ (high + np.uint64(1)))
            places.append(j - 1)
        if size * 100 > light * percent:
            keys.append(rarest(shingles, frequency.value, spare + shared_entries(size, light)))
            places.append(np.arange(len(keys[-1])))
        return np.concatenate(keys), np.concatenate(places)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in portions(batches):
            lists, places, ids, sizes = [], [], [], []
            for text in batch.column(0).to_pylist():
                shingles = shingle_hashes(text, words)
                # Sets this small are only similar to equal ones.
                if len(shingles) * (100 - percent) < percent:
                    continue
                if (own := _set_id(shingles)) in seen:
                    continue
                if len(seen) >= 500_000:
                    seen.clear()
                seen.add(own)
                keys, at = entries(shingles)
                lists.append(keys)
                places.append(at)
                ids.append(own)
                sizes.append(len(shingles))
            if lists:
                times = [len(x) for x in lists]
                yield pa.record_batch(
                    [_signed(np.concatenate(lists)), pa.array(np.repeat(np.array(ids, np.int64), times)),
                     pa.array(np.repeat(np.array(sizes, np.int32), times)),
                     pa.array(np.concatenate(places).astype(np.int32))],
                    ["key", "set_id", "size", "place"],
                )

    return run


def _shared_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of rows sorted by key and set, those whose list holds more than one set,
    each once. Only one row is carried from batch to batch."""
    held: list[np.ndarray] | None = None
    passed = False
    for batch in batches:
        if not batch.num_rows:
            continue
        rows = [batch.column(i).to_numpy() for i in range(4)]
        if held is not None:
            rows = [np.r_[h, x] for h, x in zip(held, rows, strict=True)]
        keys, ids = rows[:2]
        fresh = np.r_[True, (keys[1:] != keys[:-1]) | (ids[1:] != ids[:-1])]
        rows = [x[fresh] for x in rows]
        same = rows[0][1:] == rows[0][:-1]
        shared = np.r_[False, same] | np.r_[same, False]
        proved = bool(shared[-1]) or (passed and len(rows[0]) == 1)
        if passed:
            shared[0] = False  # already handed on
        # The last row waits for its successor, unless its predecessor proves it shared.
        held, passed = [x[-1:] for x in rows], proved
        yield pa.record_batch([pa.array(x[shared]) for x in rows], ["key", "set_id", "size", "place"])


def _marked(marks: Broadcast):
    """Of rows (id, text, text_hash), those whose hash falls into a marked cell."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cells = batch.column(2).to_numpy().view(np.uint64) >> _CELL_SHIFT
            yield batch.filter(pa.array(marks.value[cells] > 0))

    return run


def _sets(words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in portions(batches):
            sets = [shingle_hashes(t, words).tobytes() for t in batch.column(1).to_pylist()]
            yield pa.record_batch([batch.column(0), pa.array(sets, pa.binary())], ["set_id", "shingles"])

    return run


def _compare(percent: int):
    """Of rows sorted by hub with the hub's own row first, the similar members."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hub, own = None, np.empty(0, np.uint64)
        for batch in batches:
            hubs, ids = batch.column(0).to_pylist(), batch.column(1).to_pylist()
            linked = []
            for i, (h, member) in enumerate(zip(hubs, ids, strict=True)):
                shingles = np.frombuffer(batch.column(2)[i].as_buffer(), np.uint64)
                if h == member:
                    hub, own = h, shingles.copy()
                    continue
                assert h == hub, "the hub's own row comes first"
                at = np.minimum(np.searchsorted(own, shingles), len(own) - 1)
                both = int((own[at] == shingles).sum())
                if 100 * both >= percent * (len(own) + len(shingles) - both):
                    linked.append((h, member))
            yield pa.record_batch(
                [pa.array([x[i] for x in linked], pa.int64()) for i in range(2)], ["a", "b"]
            )

    return run


def similar_pairs(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The rows of ``pairs(a, b)`` whose sets are similar. A hub ``a`` with very
    many partners is dealt to several tasks, each with a copy of its set. ``pairs`` is
    read more than once, so it should be a written table."""
    slices = pairs.groupBy("a").agg(F.ceil(F.count("*") / HUB_SLICE).cast("int").alias("n"))
    members = pairs.join(slices, "a").select(
        F.col("a").alias("hub"), F.col("b").alias("set_id"), F.expr("pmod(hash(b), n)").alias("slice")
    )
    owners = slices.select(
        F.col("a").alias("hub"), F.col("a").alias("set_id"), F.explode(F.expr("sequence(0, n - 1)")).alias("slice")
    )
    return (
        members.unionByName(owners)
        .join(sets, "set_id")
        .repartition("hub", "slice")
        .sortWithinPartitions("hub", "slice", F.col("hub") != F.col("set_id"))
        .select("hub", "set_id", "shingles")
        .mapInArrow(_compare(percent), "a long, b long")
    )


def near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
    words: int = SHINGLE_WORDS, percent: int = 80,
) -> DataFrame:
    """Connected near-duplicates of all rows of ``docs``.

    Two texts are linked when their sets of ``words``-word shingles have a
    Jaccard similarity of at least ``percent`` hundredths. Returns one row per
    input row: the id, ``n_shingles`` and ``component_id``, the smallest id
    that links reach. Texts without words (or NULL) are linked with nothing.
    Equal texts under any number of rows are one set; a row whose id is NULL
    keeps its size and gets the component of its set, which is NULL if no row
    of the component has an id. Other columns of ``docs`` are ignored.
    """
    source = docs.select(
        F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.xxhash64(text_col).alias("text_hash")
    )
    kind = source.schema["id"].dataType.simpleString()
    profile = cut_lineage(
        source.mapInArrow(
            _profile(words), f"id {kind}, text_hash long, set_id long, size long, shingle long, docs long"
        ),
        "profile",
    )
    rows = profile.where("shingle is null").select("id", "text_hash", "set_id", "size")
    counts = profile.where("shingle is not null").groupBy("shingle").agg(F.sum("docs").alias("docs"))
    frequency = docs.sparkSession.sparkContext.broadcast(frequency_classes(counts))
    # Sets that an entry of a shared single list meets.
    met = counts.agg(F.avg("docs")).first()[0] or 1
    light = light_boundary(percent, float(met))

    lists = cut_lineage(
        source.select("text")
        .mapInArrow(_postings(words, percent, light, frequency), "key long, set_id long, size int, place int")
        .repartition("key")
        .sortWithinPartitions("key", "set_id")
        .mapInArrow(_shared_lists, "key long, set_id long, size int, place int"),
        "lists",
    )
    frequency.destroy()
    # A partner is at most 100 / percent times as large, so its need is known too.
    able = cut_lineage(lists.groupBy("set_id", "size").agg(F.count("*").alias("entries")).where(
        f"size <= {light} / {percent} * 100 or entries >= 1 + size * {percent} div {100 * SPAN}"
    ), "able")
    # Every later step reads the lists, so they are joined once and written.
    lists = cut_lineage(lists.join(able.select("set_id", "entries"), "set_id"), "lists")
    # An id can be missing or stand for several texts, so the text itself must fit too.
    fetched = cut_lineage(able.select("set_id").join(
        rows.groupBy("set_id").agg(F.min(F.struct("id", "text_hash")).alias("row")), "set_id"
    ), "fetched")
    # Most texts share no list. They are left out before the join, which would move them all.
    marks = docs.sparkSession.sparkContext.broadcast(_cell_table(fetched, "row.text_hash", F.lit(1)))
    texts = source.mapInArrow(_marked(marks), f"id {kind}, text string, text_hash long")
    sets = cut_lineage(
        fetched.join(texts, F.col("row.id").eqNullSafe(F.col("id")) & (F.col("row.text_hash") == F.col("text_hash")))
        .select("set_id", "text").mapInArrow(_sets(words), "set_id long, shingles binary"),
        "sets",
    )
    marks.destroy()
    if not sets.groupBy("set_id").count().where("count > 1").isEmpty():
        # The same text under the same id, or under none, was fetched more than once.
        sets = cut_lineage(sets.dropDuplicates(["set_id"]), "sets")
    labels = _connect(lists, sets, percent, light)
    # One text, and one component, may hold a large share of all rows.
    worded, total = rows.where("size > 0"), rows.count()
    own = worded.groupBy("set_id").agg(F.min("id").alias("least"), F.count("*").alias("rows"))
    own = own.join(labels.withColumnRenamed("node", "set_id"), "set_id", "left").withColumn(
        "label", F.coalesce("label", "set_id")
    )
    own = cut_lineage(own, "components")
    named = cut_lineage(own.groupBy("label").agg(F.min("least").alias("component_id"), F.count("*").alias("n")), "components")
    own = join_spread(own, named, "label", total).select("set_id", "component_id", F.col("rows").alias("n"))
    found = join_spread(worded, cut_lineage(own, "components"), "set_id", total).unionByName(
        rows.where("size = 0").withColumn("component_id", F.col("id"))
    )
    return found.select(F.col("id").alias(id_col), F.col("size").alias("n_shingles"), "component_id")


def light_boundary(percent: int, met: float) -> int:
    """The largest set size for which writing all pairs of the rarest shingles
    costs no more than writing and scanning the single lists, each entry of
    which meets ``met`` others."""
    size = 4
    while True:
        spare = size + 1 - least_overlap(size + 1, percent)
        if (spare + 2) * (spare + 1) / 2 > (spare + 1) * (1 + READ_COST * met) + 3:
            return size
        size += 1


def _connect(lists: DataFrame, sets: DataFrame, percent: int, light: int) -> DataFrame:
    """Components of the similar sets that share enough lists.

    A few rounds link every set to a hub, another one each time. Whatever shares
    lists and is still unconnected is then compared pair by pair, so that no link
    is lost.
    """
    need = F.expr(f"if(size <= {light}, 1, 1 + size div {SPAN})")
    rows = lists.withColumn("need", need)
    links, labels, total = None, None, lists.count()
    for turn in range(HUB_ROUNDS + 1):
        if labels is None:
            rest = rows.withColumn("label", F.col("set_id"))
        else:
            rest = rows.join(labels.withColumnRenamed("node", "set_id"), "set_id", "left").withColumn(
                "label", F.coalesce("label", "set_id")
            )
        # The original of many edited copies shares most of its entries: the best hub.
        order = F.xxhash64("set_id", F.lit(turn)) if turn else -F.col("entries") / F.col("size")
        first = F.min(F.struct(order.alias("order"), "set_id", "size", "need", "label"))
        hubs = rest.groupBy("key").agg(
            first.alias("hub"), F.min("label").alias("lo"), F.max("label").alias("hi"), F.count("*").alias("n")
        )
        hubs = cut_lineage(hubs.where("lo < hi").select("key", "hub", "n"), "hubs")
        if turn < HUB_ROUNDS:
            met = join_spread(rest, hubs, "key", total).selectExpr(
                "hub.set_id as a", "set_id as b", "hub.label as x", "label as y", "hub.size as m", "size as n",
                "least(need, hub.need) as need",
            )
        else:
            left = cut_lineage(rest.join(hubs.select("key"), "key"), "unconnected")
            # What a similar pair must share, and so above which place it must meet first.
            overlap = f"ceil({percent} * (p.size + q.size) / {100 + percent})"
            met = left.alias("p").join(left.alias("q"), F.expr(
                f"p.key = q.key and p.label < q.label and {overlap} <= least(p.size, q.size)"
                f" and p.place <= p.size - {overlap} and q.place <= q.size - {overlap}"
            )).selectExpr(
                "p.set_id as a", "q.set_id as b", "p.label as x", "q.label as y", "p.size as m", "q.size as n",
                "least(p.need, q.need) as need",
            )
        pairs = (
            met.where(f"x <> y and 100 * least(m, n) >= {percent} * greatest(m, n)")
            .groupBy("a", "b").agg(F.count("*").alias("met"), F.min("need").alias("need"))
        )
        if turn < HUB_ROUNDS:
            # The hub that a set meets most; it need not be the hub of every shared list.
            pairs = pairs.where("4 * met >= need").groupBy("b").agg(F.max(F.struct("met", "a"))["a"].alias("a"))
        pairs = cut_lineage(pairs.select("a", "b"), "pairs")
        found = cut_lineage(similar_pairs(pairs, sets, percent), "similar")
        if links is not None and found.isEmpty():
            continue
        links = found if links is None else links.unionByName(found)
        labels = connected_components(links)
    return labels


def document_components(spark: SparkSession, tables: str) -> DataFrame:
    """Near-duplicate component of every row of the ``documents`` table."""
    return near_duplicates(spark.read.parquet(f"{tables}/documents.parquet"))
