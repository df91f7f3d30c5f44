"""Documents that share most of their word shingles, by a chosen-path set similarity join.

A document is the set of its runs of four words.  Two documents are linked if
their sets' intersection is at least ``similarity`` of their union.

1. Paths.  In each of several independent trees, a document takes the branch of
   its smallest token under a random order of all shingles; two sets take the
   same branch as often as they are similar.  Nodes that are too large branch
   again.  At similarity 0.8, a pair shares a branch of three levels in half of
   the trees, so 12 trees miss one pair in 5,000, and less in smaller nodes.
   What is still too large after that is split, and all its parts meet.
2. Comparison.  Inside a node, sketches of 128 bytes tell which documents may be
   linked.  Nodes of several trees often give the same group; it counts once.
3. Verification.  The full sets of a group decide.  Only links that join
   documents not yet joined are kept, so their number doesn't grow with that of
   the pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seasonbook.llm.components import connected_components
from seasonbook.llm.tables import read_table
from seasonbook.workspace import fresh_folder

SHINGLE_WORDS = 4
TREES, LEVELS = 12, 3
#: Different sets that are compared with each other at once.
NODE_SETS = 2048
#: Random orders in a sketch.  Linked pairs agree in 0.8 of them on average; four standard deviations less still count.
ORDERS, SKETCH_MARGIN = 128, 4.0
MIXERS = np.random.default_rng(12).integers(1, 2**63, ORDERS + SHINGLE_WORDS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def shingle_set(text: bytes | None) -> np.ndarray:
    """Sorted 64-bit hashes of a text's different runs of four words; fewer words form one run, and no words none.

    Words stand between ASCII white space, and A-Z count as a-z.
    """
    words = (text or b"").lower().split()
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, words, repeat(0)), np.uint64, len(words))
    width = min(SHINGLE_WORDS, len(words))
    if not width:
        return hashes
    runs = np.full(len(words) - width + 1, width, np.uint64)
    for k in range(width):
        # Each place has a factor of its own, and the shift keeps sums of different places apart.
        runs += (hashes[k : len(hashes) - width + 1 + k] * MIXERS[k]) ^ (hashes[k : len(hashes) - width + 1 + k] >> np.uint64(29 + k))
    return np.unique(runs)


def smallest_tokens(shingles: np.ndarray) -> np.ndarray:
    """The smallest of the ``shingles`` in each random order."""
    smallest = np.full(ORDERS, 2**64 - 1, np.uint64)
    for start in range(0, len(shingles), 4096):
        some = shingles[start : start + 4096]
        np.minimum(smallest, (MIXERS[:ORDERS, None] * (some ^ (some >> np.uint64(31)))).min(axis=1), out=smallest)
    return (smallest >> np.uint64(16)).astype(np.uint32)


def _sketches(documents: DataFrame) -> DataFrame:
    """(doc_id, n_shingles, key, tokens, sketch): equal sets have equal keys; empty ones have NULL."""

    def sketched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [shingle_set(text.as_py()) for text in batch.column("text")]
            smallest = [smallest_tokens(shingles) if len(shingles) else None for shingles in sets]
            columns = [
                batch.column("doc_id"),
                pa.array([len(shingles) for shingles in sets], pa.int64()),
                pa.array([xxhash.xxh3_128_digest(shingles.tobytes()) if len(shingles) else None for shingles in sets], pa.binary()),
                pa.array([None if own is None else own[: TREES * LEVELS].view(np.int32) for own in smallest], pa.list_(pa.int32())),
                pa.array([None if own is None else own.astype(np.uint8).tobytes() for own in smallest], pa.binary()),
            ]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_shingles", "key", "tokens", "sketch"])

    rows = documents.select("doc_id", F.col("text").cast("binary").alias("text"))
    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(sketched, f"doc_id {kind}, n_shingles long, key binary, tokens array<int>, sketch binary")


def _nodes(sets: DataFrame) -> DataFrame:
    """The nodes of all trees in which sets meet: (place, id)."""
    trees = F.transform(
        F.sequence(F.lit(0), F.lit(TREES - 1)), lambda tree: F.struct(tree.alias("tree"), F.slice("tokens", tree * LEVELS + 1, LEVELS).alias("path"))
    )
    open_ones = sets.select("id", F.explode(trees).alias("way")).select("id", "way.path", F.xxhash64("way.tree", F.element_at("way.path", 1)).alias("node"))
    found = None
    for level in range(1, LEVELS + 1):
        sizes = open_ones.groupBy("node").count().where("count > 1")
        sized = open_ones.join(sizes, "node").checkpoint()
        settled = sized.where(F.col("count") <= NODE_SETS) if level < LEVELS else sized
        found = settled if found is None else found.unionAll(settled)
        large = sized.where(F.col("count") > NODE_SETS)
        if level == LEVELS or large.isEmpty():
            break
        open_ones = large.select("id", "path", F.xxhash64("node", F.element_at("path", level + 1)).alias("node"))
    # Each part of a node that is still too large meets itself and every other part.
    parts = F.ceil(F.col("count") / NODE_SETS).cast("int")
    own = F.pmod(F.xxhash64("id"), parts).cast("int")
    meets = F.transform(F.sequence(F.lit(0), parts - 1), lambda other: F.struct(F.least(own, other), F.greatest(own, other)))
    return found.select("id", "node", F.explode(meets).alias("meets")).select(F.xxhash64("node", "meets").alias("place"), "id")


def joined_groups(count: int, similar) -> Iterator[np.ndarray]:
    """The positions 0 to ``count`` - 1 in groups of two or more that links connect.

    ``similar`` takes a position and an array of others, and tells which of these are linked with it.
    """
    left = np.arange(count)
    while len(left):
        group, waiting, left = [left[:1]], [int(left[0])], left[1:]
        while waiting and len(left):
            linked = similar(waiting.pop(), left)
            if linked.any():
                group.append(left[linked])
                waiting.extend(left[linked].tolist())
                left = left[~linked]
        if len(group) > 1:
            yield np.concatenate(group)


def _candidate_groups(nodes: DataFrame, sets: DataFrame, similarity: float) -> DataFrame:
    """(group, id) of sets whose sketches are similar enough, each group once."""
    least = ORDERS * similarity - SKETCH_MARGIN * (ORDERS * similarity * (1 - similarity)) ** 0.5
    kind = sets.schema["id"].dataType.simpleString()

    def of_place(ids: pa.Array, sketches: np.ndarray) -> Iterator[tuple[bytes, pa.Array]]:
        for group in joined_groups(len(sketches), lambda one, others: (sketches[others] == sketches[one]).sum(axis=1) >= least):
            members = ids.take(pa.array(np.sort(group)))
            yield xxhash.xxh3_128_digest(repr(members.to_pylist())), members

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Rows come in order of places, and a place may go on in the next batch."""
        held: list[pa.RecordBatch] = []

        def groups(rows: pa.Table) -> Iterator[pa.RecordBatch]:
            places = rows.column("place").to_numpy()
            sketches = np.frombuffer(b"".join(rows.column("sketch").to_pylist()), np.uint8).reshape(-1, ORDERS)
            ids = pa.chunked_array(rows.column("id")).combine_chunks()
            edges = np.flatnonzero(np.diff(places, prepend=places[0] - 1, append=places[-1] - 1) if len(places) else places)
            found = [group for a, b in zip(edges[:-1].tolist(), edges[1:].tolist(), strict=True) if b - a > 1 for group in of_place(ids[a:b], sketches[a:b])]
            if found:
                names = pa.array([name for name, members in found for _ in range(len(members))], pa.binary())
                yield pa.RecordBatch.from_arrays([names, pa.chunked_array([members for _, members in found]).combine_chunks()], ["group", "id"])

        for batch in batches:
            if not batch.num_rows:
                continue
            places = batch.column("place").to_numpy()
            last = int(np.searchsorted(places, places[-1])) if places[0] != places[-1] else 0
            if last or (held and held[-1].column("place")[0].as_py() != places[0]):
                yield from groups(pa.Table.from_batches([*held, *([batch.slice(0, last)] if last else [])]))
                held = []
            held.append(batch.slice(last))
        if held:
            yield from groups(pa.Table.from_batches(held))

    rows = nodes.join(sets.select("id", "sketch"), "id").repartition("place").sortWithinPartitions("place", "id")
    return rows.mapInArrow(compared, f"group binary, id {kind}").distinct()


def _links(groups: DataFrame, documents: DataFrame, similarity: float) -> DataFrame:
    """Links (a, b) of similarity at least ``similarity`` that connect each group's documents as all such links would."""
    kind = documents.schema["doc_id"].dataType.simpleString()

    def with_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = pa.array([shingle_set(text.as_py()).tobytes() for text in batch.column("text")], pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("groups"), sets], ["doc_id", "groups", "shingles"])

    def verified(group: pa.Table) -> pa.Table:
        sets = [np.frombuffer(shingles.as_buffer(), np.uint64) for shingles in group.column("shingles")]
        sizes = np.array([len(own) for own in sets])
        _, numbers = np.unique(np.concatenate(sets), return_inverse=True)
        starts = np.cumsum(sizes) - sizes
        marked = np.zeros(len(numbers), bool)

        def similar(one: int, others: np.ndarray) -> np.ndarray:
            own = numbers[starts[one] : starts[one] + sizes[one]]
            marked[own] = True
            shared = np.add.reduceat(marked[numbers], starts, dtype=np.int64)[others]
            marked[own] = False
            return shared >= similarity * (sizes[one] + sizes[others] - shared) - 1e-9

        ids = pa.chunked_array(group.column("doc_id")).combine_chunks()
        found = [(members[1:], np.full(len(members) - 1, members[0])) for members in joined_groups(len(sets), similar)]
        a, b = (np.concatenate(side) for side in zip(*found, strict=True)) if found else (np.zeros(0, int), np.zeros(0, int))
        return pa.table({"a": ids.take(pa.array(a)), "b": ids.take(pa.array(b))})

    wanted = groups.groupBy(F.col("id").alias("doc_id")).agg(F.collect_set("group").alias("groups"))
    texts = documents.select("doc_id", F.col("text").cast("binary").alias("text")).join(wanted, "doc_id")
    sets = texts.mapInArrow(with_sets, f"doc_id {kind}, groups array<binary>, shingles binary")
    members = sets.select("doc_id", F.explode("groups").alias("group"), "shingles").where(F.length("shingles") > 0)
    return members.groupBy("group").applyInArrow(verified, f"a {kind}, b {kind}")


def similar_documents(documents: DataFrame, similarity: float = 0.8) -> DataFrame:
    """doc_id, ``n_shingles`` and ``component_id`` of every row of ``documents`` (doc_id, text).

    ``component_id`` is the smallest doc_id that links lead to, the document's
    own included.  Documents without words (NULL, empty, blank) are linked with
    nothing.  Texts may have any length.  Repeated rows stay repeated, and rows
    that share a doc_id share their links.  Other columns are ignored.
    """
    spark = documents.sparkSession
    path = fresh_folder(spark, "shingle-sketches")
    _sketches(documents).write.parquet(path)
    marked = spark.read.parquet(path)
    sets = marked.where("key IS NOT NULL").groupBy("key").agg(F.min("doc_id").alias("id"), F.first("tokens").alias("tokens"), F.first("sketch").alias("sketch"))
    sets = sets.where("id IS NOT NULL").checkpoint()
    groups = _candidate_groups(_nodes(sets), sets, similarity)
    roots = connected_components(_links(groups, documents, similarity))
    rooted = sets.join(roots, sets.id == roots.node, "left").select("key", F.coalesce("root", "id").alias("component_id"))
    rows = marked.select("doc_id", "n_shingles", "key")
    alone = rows.where("key IS NULL").select("doc_id", "n_shingles", F.col("doc_id").alias("component_id"))
    return rows.where("key IS NOT NULL").join(rooted, "key", "left").select("doc_id", "n_shingles", "component_id").unionAll(alone)


def document_links(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its group of near copies, and whether it is the one to keep."""
    found = similar_documents(read_table(spark, folder, "documents"))
    return found.withColumn("kept", F.col("doc_id") == F.col("component_id"))
