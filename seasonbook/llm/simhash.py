"""Near-duplicate documents by SimHash.

Every document gets a 64-bit fingerprint of its word shingles.  Two documents
are linked if their fingerprints differ in at most ``distance`` bits, and linked
documents form a group.

Candidates.  Of ``distance`` + 1 blocks of a fingerprint, a linked pair agrees
in at least one, and of as many blocks of the remaining bits in at least one
more.  Fingerprints are therefore put into one bucket for each such pair of
blocks.  No linked pair is missed, and buckets stay small as the corpus grows.

Comparison.  Inside a bucket, fingerprints are stored as bit planes: one machine
word holds the same bit of 64 of them.  Carry-save counters add up 64 distances
at a time, and a word is abandoned once all of its distances exceed the limit.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seasonbook.llm.components import connected_components
from seasonbook.llm.tables import packed, read_table, unpacked

SEED = 42
ONES = np.uint64(2**64 - 1)
#: Rows of a bucket that one task compares with each other; larger buckets are split.
BUCKET_ROWS = 16_384
#: Small buckets are compared together, about as many rows at once.
PACKED_ROWS = 1_024
#: Counters held at once while comparing: 8 bytes each.
COUNTERS = 1 << 18
#: Bit planes added between two looks at what can be abandoned.
PLANES = 8


def fingerprint(text: bytes | None, width: int = 3) -> int:
    """The SimHash of a UTF-8 text: a bit is 1 if it is set in over half the hashes of its shingles.

    Words are separated by ASCII white space, and A-Z count as a-z.  A shingle is
    ``width`` words joined by spaces, repeats included; fewer words form one
    shingle.  Without words the fingerprint is 0.
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    shingles = map(b" ".join, zip(*(words[k:] for k in range(width)), strict=False)) if len(words) > width else [b" ".join(words)]
    count = max(1, len(words) - width + 1)
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(SEED)), np.uint64, count)
    totals = np.zeros(64, np.int64)
    for start in range(0, count, 1 << 16):
        # One byte per bit, eight of them added as one word; 255 rows fit a byte.
        bits = np.unpackbits(hashes[start : start + (1 << 16)].view(np.uint8), bitorder="little").view(np.uint64).reshape(-1, 8)
        sums = np.add.reduceat(bits, np.arange(0, len(bits), 255), axis=0)
        totals += sums.view(np.uint8).reshape(-1, 64).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * totals > count, bitorder="little").view(np.uint64)[0])


def fingerprints(documents: DataFrame, width: int = 3) -> DataFrame:
    """(doc_id, fingerprint) of every row of ``documents``; the fingerprint is the long with the same bits."""

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = np.array([fingerprint(text.as_py(), width) for text in batch.column("text")], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(values.view(np.int64))], ["doc_id", "fingerprint"])

    rows = documents.select("doc_id", F.col("text").cast("binary").alias("text"))
    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(of_batches, f"doc_id {kind}, fingerprint long")


def bit_planes(values: np.ndarray) -> np.ndarray:
    """64 rows: row b holds bit b of every value, 64 values to a word."""
    padded = np.zeros(-(-len(values) // 64) * 64, np.uint64)
    padded[: len(values)] = values
    bits = np.unpackbits(padded.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    return np.packbits(np.ascontiguousarray(bits.T), axis=1, bitorder="little").view(np.uint64)


def close_pairs(left: np.ndarray, planes: np.ndarray, count: int, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions (in ``left``, among the ``count`` values of ``planes``) of all pairs within ``distance`` bits."""
    row, word = (x.ravel() for x in np.indices((len(left), planes.shape[1])))
    width = distance.bit_length()
    # Counting starts so high that a counter overflows just when its distance exceeds the limit.
    start = 2**width - 1 - distance
    counters = [np.full(len(row), ONES if start >> k & 1 else 0, np.uint64) for k in range(width)]
    far = np.zeros(len(row), np.uint64)
    for plane in range(64):
        mine = np.where(left >> np.uint64(plane) & np.uint64(1), ONES, np.uint64(0))
        carry = planes[plane][word] ^ mine[row]
        for k, counter in enumerate(counters):
            counters[k], carry = counter ^ carry, counter & carry
        far |= carry
        if plane % PLANES == PLANES - 1:
            alive = far != ONES
            row, word, far, counters = row[alive], word[alive], far[alive], [c[alive] for c in counters]
    at, lane = np.nonzero(np.unpackbits((~far).view(np.uint8).reshape(-1, 8), axis=1, bitorder="little"))
    other = word[at] * 64 + lane
    real = other < count
    return row[at][real], other[real]


def group_roots(values: np.ndarray, distance: int) -> np.ndarray:
    """For each value, the position of the first value of its group; memory does not grow with the number of pairs."""
    planes = bit_planes(values)
    parent = np.arange(len(values))
    step = max(1, COUNTERS // planes.shape[1])
    for start in range(0, len(values), step):
        a, b = close_pairs(values[start : start + step], planes, len(values), distance)
        a = a + start
        while len(a):
            low, high = np.minimum(parent[a], parent[b]), np.maximum(parent[a], parent[b])
            open_ones = low != high
            a, b = a[open_ones], b[open_ones]
            np.minimum.at(parent, high[open_ones], low[open_ones])
            while (shorter := parent[parent]).tobytes() != parent.tobytes():
                parent = shorter
    return parent


def block_masks(distance: int) -> list[int]:
    """For each pair of blocks that a linked pair may agree in, the bits of both."""
    blocks = distance + 1
    masks = []
    for first in range(blocks):
        kept = range(64 * first // blocks, 64 * (first + 1) // blocks)
        rest = [bit for bit in range(64) if bit not in kept]
        for second in range(blocks):
            more = rest[len(rest) * second // blocks : len(rest) * (second + 1) // blocks]
            masks.append(sum(1 << bit for bit in [*kept, *more]))
    return masks


def _signed(value: int) -> int:
    return value - 2**64 if value >= 2**63 else value


def _links(values: DataFrame, distance: int) -> DataFrame:
    """Links (a, b) that connect the distinct fingerprints of ``values`` as all pairs within ``distance`` would."""
    buckets = F.array(
        *(
            F.struct(F.lit(k).alias("table"), F.col("fingerprint").bitwiseAND(F.lit(_signed(mask))).alias("bits"))
            for k, mask in enumerate(block_masks(distance))
        )
    )
    placed = values.select("fingerprint", F.explode(buckets).alias("bucket"))
    shared = placed.groupBy("bucket").count().where("count > 1")
    parts = F.ceil(F.col("count") / BUCKET_ROWS).cast("int")
    own = F.pmod(F.xxhash64("fingerprint"), parts).cast("int")
    # Each part of a large bucket meets itself and every other part.
    meets = F.transform(F.sequence(F.lit(0), parts - 1), lambda other: F.struct(F.least(own, other), F.greatest(own, other)))
    dealt = (
        placed.join(shared, "bucket")
        .select("fingerprint", "bucket", F.explode(meets).alias("meets"))
        .select("fingerprint", F.xxhash64("bucket", "meets").alias("place"))
    )

    def linked(values: np.ndarray) -> pd.DataFrame:
        roots = values[group_roots(values.view(np.uint64), distance)]
        moved = roots != values
        return pd.DataFrame({"a": values[moved], "b": roots[moved]})

    def compare(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: list[pd.DataFrame] = []
        rows = 0
        for frame in frames:
            held.append(frame)
            rows += len(frame)
            if rows < PACKED_ROWS:
                continue
            waiting = pd.concat(held)
            places, values = waiting["place"].to_numpy(), waiting["fingerprint"].to_numpy()
            ends = np.flatnonzero(np.diff(places)) + 1
            start = 0
            for end in ends:
                if end - start >= PACKED_ROWS:
                    yield linked(values[start:end])
                    start = end
            held, rows = [waiting.iloc[start:]], len(waiting) - start
        if rows:
            yield linked(pd.concat(held)["fingerprint"].to_numpy())

    return dealt.repartition("place").sortWithinPartitions("place").mapInPandas(compare, "a long, b long")


def near_duplicates(documents: DataFrame, width: int = 3, distance: int = 3) -> DataFrame:
    """(doc_id, fingerprint, component_id) of every document.

    ``component_id`` is the smallest doc_id that links of at most ``distance``
    bits lead to, the document's own included.  Documents without words (NULL,
    empty, blank) have fingerprint 0 and are linked like any other.  Repeated
    rows stay repeated; other columns are ignored.
    """
    marked = fingerprints(documents, width).checkpoint()
    values = marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")).checkpoint()
    roots = connected_components(_links(values, distance))
    rooted = values.join(roots, values.fingerprint == roots.node, "left").select(
        "fingerprint", "first_id", F.coalesce("root", "fingerprint").alias("root")
    )
    components = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    return marked.join(rooted.join(components, "root").select("fingerprint", "component_id"), "fingerprint").select(
        "doc_id", "fingerprint", "component_id"
    )


def keep_one_of_each_group(documents: DataFrame, width: int = 3, distance: int = 3) -> DataFrame:
    """``documents`` with only the document of the smallest doc_id from each group of near duplicates.

    Rows that share a doc_id count as one document and stay or go together.
    """
    extra = near_duplicates(documents, width, distance).where("doc_id <> component_id").select(F.col("doc_id").alias("extra"))
    rows = documents.select(F.col("doc_id").alias("id"), packed(documents).alias("row"))
    return unpacked(rows.join(extra, F.col("id") == F.col("extra"), "left_anti"), "row", documents.columns)


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's fingerprint (16 hexadecimal digits) and near-duplicate group."""
    groups = near_duplicates(read_table(spark, folder, "documents"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
