"""Ranked full-text search for a set of queries, by Block-Max MaxScore.

Documents are indexed in shards, one row of a Parquet table each.  A term's
postings lie in blocks: 16-bit offsets from the block's first document, the
occurrences, and the largest score part in the block.

A query adds up whole posting lists, those that can score highest first.  Once
the lists that are left can't lift a new document into the best ones, they are
no longer essential: they only add to documents found so far.  The maxima of
their blocks then reject most of these before a block is unpacked.  The best
documents of all shards are merged at the end.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from seasonbook.llm.tables import read_table
from seasonbook.workspace import fresh_folder

#: Postings in a block.
BLOCK = 64
#: A shard is closed at so many documents (their numbers take 16 bits) or postings.
SHARD_DOCUMENTS, SHARD_POSTINGS = 1 << 16, 1 << 22
#: Bytes of query text that are sent to every task at once; more queries take more passes.
QUERY_BYTES = 8 << 20
#: ASCII letters and digits, and all characters beyond ASCII, form terms; A-Z count as a-z.
TERM_BYTES = bytes(ord(chr(b).lower()) if b < 128 and chr(b).isalnum() else b if b > 127 else 32 for b in range(256))


def terms_of(text: bytes | None) -> list[bytes]:
    return (text or b"").translate(TERM_BYTES).split()


@dataclass(frozen=True)
class Queries:
    """Numbered terms, and each query as the numbers of its terms with how often they occur."""

    ids: pa.Array
    numbers: dict[bytes, int]
    terms: list[tuple[np.ndarray, np.ndarray]]

    @classmethod
    def of(cls, ids: pa.Array, texts: list[bytes | None]) -> Queries:
        numbers: dict[bytes, int] = {}
        found = [Counter(numbers.setdefault(term, len(numbers)) for term in terms_of(text)) for text in texts]
        return cls(ids, numbers, [(np.array(list(c), np.int64), np.array(list(c.values()), np.int64)) for c in found])


@dataclass(frozen=True)
class Corpus:
    """Documents with a term, all their terms, and the weight of each query term."""

    documents: int
    terms: int
    weights: np.ndarray

    @classmethod
    def of(cls, documents: int, terms: int, holding: np.ndarray) -> Corpus:
        weights = [math.floor(1000 * math.log((2 * documents + 2) / (2 * n + 1))) for n in holding.tolist()]
        return cls(documents, terms, np.array(weights, np.int64))

    def length_part(self, lengths: np.ndarray) -> np.ndarray:
        """Long documents need more occurrences for the same score: 100 for one of mean length."""
        return 25 + 75 * lengths * self.documents // max(1, self.terms)


class Shard:
    """The postings of the query terms in some documents."""

    def __init__(self, corpus: Corpus, lengths: np.ndarray, sizes: np.ndarray, documents: np.ndarray, times: np.ndarray) -> None:
        """``sizes`` counts the postings of each term; ``documents`` and ``times`` are in order of terms, then documents."""
        self.times, self.length_part = times, corpus.length_part(lengths)
        self.weights = corpus.weights
        starts = np.cumsum(sizes) - sizes
        blocks = -(-sizes // BLOCK)
        #: Term k has the blocks from bounds[k] to bounds[k + 1].
        self.bounds = np.concatenate([[0], np.cumsum(blocks)])
        of_term = np.repeat(np.arange(len(sizes)), blocks)
        self.starts = starts[of_term] + (np.arange(len(of_term)) - self.bounds[of_term]) * BLOCK
        self.ends = np.minimum(self.starts + BLOCK, (starts + sizes)[of_term])
        self.firsts, self.lasts = documents[self.starts].astype(np.int64), documents[self.ends - 1]
        self.offsets = (documents - np.repeat(self.firsts, self.ends - self.starts)).astype(np.uint16)
        parts = self._parts(documents, self.times)
        self.maxima = np.maximum.reduceat(parts, self.starts) if len(parts) else parts
        self.list_maxima = np.zeros(len(sizes), np.int64)
        np.maximum.at(self.list_maxima, of_term, self.maxima)
        self.scratch = np.zeros(len(lengths), np.int64)

    def _parts(self, documents: np.ndarray, times: np.ndarray) -> np.ndarray:
        times = times.astype(np.int64)
        return 1_000_000_000 * times // (1000 * times + 8 * self.length_part[documents])

    def _unpacked(self, blocks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The documents and score parts of whole blocks."""
        sizes = self.ends[blocks] - self.starts[blocks]
        at = np.arange(sizes.sum()) + np.repeat(self.starts[blocks] - (np.cumsum(sizes) - sizes), sizes)
        documents = self.offsets[at] + np.repeat(self.firsts[blocks], sizes)
        return documents, self._parts(documents, self.times[at])

    def best(self, terms: np.ndarray, times: np.ndarray, count: int, least: int) -> tuple[np.ndarray, np.ndarray]:
        """Documents and scores of at least all that are among the ``count`` best and reach ``least``."""
        weights = times * self.weights[terms]
        limits = weights * self.list_maxima[terms]
        order = np.argsort(-limits)[: np.count_nonzero(limits)]
        terms, weights, limits = terms[order], weights[order], limits[order]
        # What the lists from k on can add to one document.
        rest = np.append(np.cumsum(limits[::-1])[::-1], 0)
        scores = np.zeros(len(self.scratch), np.int64)
        essential = highest = 0
        while essential < len(terms) and rest[essential] >= least:
            term = terms[essential]
            documents, parts = self._unpacked(np.arange(self.bounds[term], self.bounds[term + 1]))
            scores[documents] += weights[essential] * parts
            essential += 1
            # Only a document above what the other lists can add may end the search for new ones.
            highest = max(highest, int(scores[documents].max()))
            if len(scores) > count and highest > rest[essential]:
                least = max(least, int(np.partition(scores, -count)[-count]))
        found = np.flatnonzero((scores > 0) & (scores + rest[essential] >= least))
        scores = scores[found]
        if essential == len(terms) or not len(found):
            return found, scores

        # Block maxima of the other lists: what each can add to each document found.
        blocks, adds = [], []
        for term, weight in zip(terms[essential:], weights[essential:], strict=True):
            low, high = self.bounds[term], self.bounds[term + 1]
            block = np.minimum(low + np.searchsorted(self.lasts[low:high], found), high - 1)
            inside = (self.firsts[block] <= found) & (found <= self.lasts[block])
            blocks.append(np.where(inside, block, -1))
            adds.append(np.where(inside, weight * self.maxima[block], 0))
        block, add = np.stack(blocks), np.stack(adds)
        limit = scores + add.sum(axis=0)
        for k, weight in enumerate(weights[essential:]):
            alive = limit >= least
            found, scores, limit, block, add = found[alive], scores[alive], limit[alive], block[:, alive], add[:, alive]
            needed = np.unique(block[k])
            documents, parts = self._unpacked(needed[needed >= 0])
            self.scratch[documents] = weight * parts
            more = self.scratch[found]
            self.scratch[documents] = 0
            scores, limit = scores + more, limit + more - add[k]
            if len(scores) > count:
                least = max(least, int(np.partition(scores, -count)[-count]))
        return found, scores


def _write_index(documents: DataFrame, queries, path: str) -> DataFrame:
    """One row per shard: its documents, their lengths, and the postings of the query terms."""
    kind = documents.schema["doc_id"].dataType.simpleString()

    def indexed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbers = queries.value.numbers
        doc_ids: list[pa.Array] = []
        lengths: list[int] = []
        postings: list[tuple[np.ndarray, ...]] = []
        held = 0

        def written() -> pa.RecordBatch:
            documents, terms, times = (np.concatenate(parts) for parts in zip(*postings, strict=True))
            order = np.argsort(terms, kind="stable")
            held_terms, sizes = np.unique(terms, return_counts=True)
            ids = pa.chunked_array(doc_ids).combine_chunks()
            row = {
                "doc_ids": pa.ListArray.from_arrays([0, len(ids)], ids),
                "lengths": pa.array([lengths], pa.list_(pa.int64())),
                "terms": pa.array([held_terms], pa.list_(pa.int64())),
                "sizes": pa.array([sizes], pa.list_(pa.int64())),
                "documents": pa.array([documents[order].astype("<u2").tobytes()]),
                "times": pa.array([times[order].astype("<u4").tobytes()]),
            }
            return pa.RecordBatch.from_arrays(list(row.values()), list(row))

        for batch in batches:
            start = 0
            for row, text in enumerate(batch.column("text")):
                terms = terms_of(text.as_py())
                known = np.fromiter(map(numbers.get, terms, repeat(-1)), np.int64, len(terms))
                own, times = np.unique(known[known >= 0], return_counts=True)
                postings.append((np.full(len(own), len(lengths)), own, times))
                lengths.append(len(terms))
                held += len(own)
                if len(lengths) == SHARD_DOCUMENTS or held >= SHARD_POSTINGS:
                    doc_ids.append(batch.column("doc_id").slice(start, row + 1 - start))
                    yield written()
                    doc_ids, lengths, postings, held, start = [], [], [], 0, row + 1
            doc_ids.append(batch.column("doc_id").slice(start))
        if lengths:
            yield written()

    columns = f"doc_ids array<{kind}>, lengths array<long>, terms array<long>, sizes array<long>, documents binary, times binary"
    documents.mapInArrow(indexed, columns).write.parquet(path)
    return documents.sparkSession.read.parquet(path)


def _statistics(index: DataFrame, terms: int) -> Corpus:
    """Counts over all documents; one row per query term reaches the Spark driver."""
    holding = index.select(F.explode(F.arrays_zip("terms", "sizes")).alias("held")).groupBy("held.terms").agg(F.sum("held.sizes"))
    counts = np.zeros(terms, np.int64)
    for term, n in holding.collect():
        counts[term] = n
    with_terms = F.sum(F.size(F.filter("lengths", lambda n: n > 0)))
    documents, words = index.agg(with_terms, F.sum(F.aggregate("lengths", F.lit(0).cast("long"), lambda total, n: total + n))).first()
    return Corpus.of(documents or 0, words or 0, counts)


def _search(index: DataFrame, queries, corpus: Corpus, count: int, item_kind: str) -> DataFrame:
    """The best documents of every shard: (query, item_id, doc_id, score)."""

    def searched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        asked = queries.value.terms
        # The score that a document needs to be among the best of the shards so far.
        least = np.ones(len(asked), np.int64)
        for row in (batch.slice(k, 1) for batch in batches for k in range(batch.num_rows)):
            values = {name: row.column(name).flatten() for name in ("doc_ids", "lengths", "terms", "sizes")}
            sizes = np.zeros(len(corpus.weights), np.int64)
            sizes[values["terms"].to_numpy()] = values["sizes"].to_numpy()
            packed = (np.frombuffer(row.column(name)[0].as_py(), kind) for name, kind in (("documents", "<u2"), ("times", "<u4")))
            shard = Shard(corpus, values["lengths"].to_numpy(), sizes, *packed)
            doc_ids = values["doc_ids"]
            place = np.empty(len(doc_ids), np.int64)
            place[pc.array_sort_indices(doc_ids, null_placement="at_start").to_numpy()] = np.arange(len(doc_ids))
            rows: list[np.ndarray] = [np.zeros((3, 0), np.int64)]
            for number, (terms, times) in enumerate(asked):
                found, scores = shard.best(terms, times, count, int(least[number]))
                first = np.lexsort((place[found], -scores))[:count]
                if len(first) == count:
                    least[number] = max(least[number], scores[first[-1]])
                rows.append(np.stack([np.full(len(first), number), found[first], scores[first]]))
            query, found, scores = np.concatenate(rows, axis=1)
            columns = [pa.array(query), queries.value.ids.take(pa.array(query)), doc_ids.take(pa.array(found)), pa.array(scores)]
            yield pa.RecordBatch.from_arrays(columns, ["query", "item_id", "doc_id", "score"])

    kind = index.schema["doc_ids"].dataType.elementType.simpleString()
    return index.mapInArrow(searched, f"query long, item_id {item_kind}, doc_id {kind}, score long")


def search(documents: DataFrame, items: DataFrame, count: int = 10) -> DataFrame:
    """The ``count`` best of ``documents`` (doc_id, text) for each row of ``items`` (item_id, text): item_id, rank, doc_id, score.

    Scores are whole numbers.  Rare terms weigh more, further occurrences add
    less and less, and long documents need more of them.  Only scores above 0
    count; equal ones are in order of doc_id.  NULL and empty texts have no
    terms: such items find nothing, and such documents are not found.  Texts may
    have any length.  Repeated items are each answered, repeated documents each
    found, and other columns are ignored.
    """
    spark = documents.sparkSession
    texts = documents.select("doc_id", F.col("text").cast("binary").alias("text"))
    wanted = items.select("item_id", F.col("text").cast("binary").alias("text"))
    ids = wanted.schema["item_id"].dataType.simpleString()
    slices = max(1, -(-(wanted.agg(F.sum(F.length("text"))).first()[0] or 0) // QUERY_BYTES))
    found = None
    for number in range(slices):
        asked = wanted.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(slices)) == number).toArrow().combine_chunks()
        queries = spark.sparkContext.broadcast(Queries.of(pa.chunked_array(asked.column("item_id")).combine_chunks(), asked.column("text").to_pylist()))
        index = _write_index(texts, queries, fresh_folder(spark, "search-index"))
        part = _search(index, queries, _statistics(index, len(queries.value.numbers)), count, ids).withColumn("slice", F.lit(number))
        found = part if found is None else found.unionAll(part)
    best = Window.partitionBy("slice", "query").orderBy(F.desc("score"), "doc_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= count).select("item_id", "rank", "doc_id", "score")


def benchmark_searches(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that fit each benchmark item best, to see what a corpus holds on its subject."""
    return search(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
