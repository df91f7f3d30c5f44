"""How often each document holds each word: a sparse matrix in row-wise (CSR) shards.

A task numbers the words of its shard as they come.  The words of all shards
then form one dictionary, and each shard's numbers are replaced by those of the
dictionary.  So only different words are joined, not every word of every
text, and a frequent word counts once per shard.
"""

from __future__ import annotations

from array import array
from collections import Counter
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from seasonbook.workspace import fresh_folder

#: A shard is closed at so many filled cells.
SHARD_CELLS = 1 << 21


#: A column's type, and the function that gives its value for a text (UTF-8, NULL as empty).
Measure = tuple[pa.DataType, Callable[[bytes], object]]


class _Numbers(dict):
    """Gives every new word the next number."""

    def __missing__(self, word: bytes) -> int:
        self[word] = len(self)
        return self[word]


def _planes(values: array) -> bytes:
    """32-bit numbers with their lowest bytes first, then all second bytes, and so on: high bytes are mostly 0 and compress well."""
    return np.array(values, "<i4").view(np.uint8).reshape(-1, 4).T.tobytes()


def _from_planes(packed: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(packed, np.uint8).reshape(4, -1).T).view("<i4").ravel()


def _count_words(texts: DataFrame, path: str, measures: dict[str, Measure]) -> DataFrame:
    """The shards of ``texts`` (key, text as bytes), one row each: keys, ends, word numbers (``cells``), counts and the shard's words."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys: list[pa.Array] = []
        words = _Numbers()
        ends: list[int] = []
        cells, times = array("i"), array("i")
        measured: dict[str, list] = {name: [] for name in measures}

        def written() -> pa.RecordBatch:
            own = pa.chunked_array(keys).combine_chunks()
            packed = (pa.array([column]) for column in (np.array(ends, "<i8").tobytes(), _planes(cells), times.tobytes()))
            columns = [pa.ListArray.from_arrays([0, len(own)], own), *packed, pa.array([list(words)], pa.list_(pa.binary()))]
            columns += [pa.array([measured[name]], pa.list_(kind)) for name, (kind, _) in measures.items()]
            return pa.RecordBatch.from_arrays(columns, ["keys", "ends", "cells", "times", "words", *measures])

        for batch in batches:
            start = 0
            for row, text in enumerate(batch.column("text")):
                own = text.as_py() or b""
                for name, (_, measure) in measures.items():
                    measured[name].append(measure(own))
                counts = Counter(own.split())
                cells.extend(map(words.__getitem__, counts))
                times.extend(counts.values())
                ends.append(len(cells))
                if len(cells) >= SHARD_CELLS:
                    keys.append(batch.column("key").slice(start, row + 1 - start))
                    yield written()
                    keys, words, ends, cells, times, start = [], _Numbers(), [], array("i"), array("i"), row + 1
                    measured = {name: [] for name in measures}
            keys.append(batch.column("key").slice(start))
        if ends:
            yield written()

    kind = texts.schema["key"].dataType.simpleString()
    columns = f"keys array<{kind}>, ends binary, cells binary, times binary, words array<binary>"
    columns += "".join(f", `{name}` array<{from_arrow_type(kind).simpleString()}>" for name, (kind, _) in measures.items())
    texts.mapInArrow(counted, columns).withColumn("shard", F.monotonically_increasing_id()).write.parquet(path)
    return texts.sparkSession.read.parquet(path)


def term_matrix(texts: DataFrame, measures: dict[str, Measure] | None = None) -> tuple[DataFrame, DataFrame]:
    """The matrix of ``texts`` (key, text), and its dictionary as (word, number).

    Each row of the matrix is a shard: the ``keys`` of its documents, the
    ``ends`` of their cells (packed 64-bit integers), and each cell's word number
    (``terms``, 64 bits) and count (``times``, 32 bits).  Words stand between ASCII
    white space and keep their case.  NULL and empty texts have no cells.  ``key``
    may be of any type and need not be unique.  ``sums`` and ``filled`` have each
    row's sum and its number of filled cells.  ``measures`` are further columns,
    one value per text, taken while the text is at hand.
    """
    measures = measures or {}
    shards = _count_words(texts.select("key", F.col("text").cast("binary").alias("text")), fresh_folder(texts.sparkSession, "term-matrix"), measures)
    words = shards.select(F.col("shard").alias("of"), F.posexplode("words").alias("place", "word"))

    def numbered_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Equal words follow each other.  The order is the same if a lost task runs again, and so are the numbers."""
        number, last = TaskContext.get().partitionId() << 40, None
        for batch in batches:
            if batch.num_rows:
                word = batch.column("word")
                new = np.ones(batch.num_rows, bool)
                new[0] = word[0].as_py() != last
                new[1:] = pc.not_equal(word[1:], word[:-1]).to_numpy(zero_copy_only=False)
                numbers = number + np.cumsum(new)
                number, last = numbers[-1], word[-1].as_py()
                yield pa.RecordBatch.from_arrays([batch.column("of"), batch.column("place"), word, pa.array(numbers)], ["of", "place", "word", "number"])

    ordered = words.repartition("word").withColumn("hash", F.xxhash64("word")).sortWithinPartitions("hash", "word")
    numbered = ordered.mapInArrow(numbered_words, "of long, place int, word binary, number long")

    def renumbered(shard: pa.Table, numbered: pa.Table) -> pa.Table:
        numbers = np.empty(numbered.num_rows, "<i8")
        numbers[numbered.column("place").to_numpy()] = numbered.column("number").to_numpy()
        terms, sums, filled = [], [], []
        for row in shard.select(["cells", "ends", "times"]).to_pylist():
            terms.append(numbers[_from_planes(row["cells"])].tobytes())
            ends = np.concatenate([[0], np.frombuffer(row["ends"], "<i8")])
            below = np.concatenate([[0], np.cumsum(np.frombuffer(row["times"], "<i4"), dtype=np.int64)])
            sums.append(np.diff(below[ends]))
            filled.append(np.diff(ends))
        kept = [shard.column(name) for name in ("keys", "ends", "times", *measures)]
        counts = [pa.array(column, pa.list_(pa.int64())) for column in (sums, filled)]
        return pa.table([*kept, pa.array(terms, pa.binary()), *counts], ["keys", "ends", "times", *measures, "terms", "sums", "filled"])

    pairs = shards.drop("words").groupBy("shard").cogroup(numbered.select("of", "place", "number").groupBy("of"))
    columns = [f"`{name}` {shards.schema[name].dataType.simpleString()}" for name in ("keys", "ends", "times", *measures)]
    matrix = pairs.applyInArrow(renumbered, ", ".join([*columns, "terms binary", "sums array<long>", "filled array<long>"]))
    return matrix, numbered.select("word", "number").distinct()


def row_totals(matrix: DataFrame) -> DataFrame:
    """(key, n_words, n_distinct) of every document: its row's sum and its number of filled cells; then its measures."""
    measures = [name for name in matrix.columns if name not in ("keys", "ends", "times", "terms", "sums", "filled")]
    columns = {"key": "keys", "n_words": "sums", "n_distinct": "filled", **{name: name for name in measures}}
    return matrix.select(F.inline(F.arrays_zip(*(F.col(column).alias(name) for name, column in columns.items())))).toDF(*columns)
