"""How well each document's words fit their surroundings: masked pseudo-likelihood.

A small network sees two words on either side of a place and predicts the word
there.  The logarithms of these conditional probabilities, summed over all
places, score the document.

A word's probability is that of its class, which the network predicts, times the
word's share of the class in the corpus.  Frequent words have a class of their
own or with few others.  Words outside the vocabulary form the last class; their
counts stay a distributed table, which is joined to the documents.  So every word
has its own probability, and those of all words add up to one.

Word counts come from all documents, and so does the training: every place of
every document is predicted once, in batches inside the tasks, and the tasks'
weights are averaged.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seasonbook.llm.tables import read_table
from seasonbook.workspace import fresh_folder

CLASSES, HIDDEN = 128, 32
#: Places around the predicted word.
WINDOW = (-2, -1, 1, 2)
#: Words whose class and share are sent to every task.
VOCABULARY = 16_384
#: Different words a task counts before it hands its counts on.
COUNTED = 200_000
#: The rounds share out the places of every text; after each the weights are averaged.
ROUNDS = 2
BATCH = 1024


class Vocabulary:
    """The class of each frequent word, and the logarithm of its share of that class."""

    def __init__(self, counts: list[tuple[bytes, int]], rest_count: int) -> None:
        self.numbers = {word: k for k, (word, _) in enumerate(counts)}
        n = np.array([count for _, count in counts] + [0], np.float64)
        middle = (np.cumsum(n) - n / 2) / max(1.0, n.sum())
        self.classes = np.minimum((middle * (CLASSES - 1)).astype(np.int64), CLASSES - 2)
        totals = np.bincount(self.classes[:-1], n[:-1], CLASSES)
        self.shares = np.zeros(len(n))
        self.shares[:-1] = np.log(n[:-1] / totals[self.classes[:-1]])
        self.classes[-1] = CLASSES - 1
        totals[-1] = rest_count
        #: How often each class occurs.
        self.totals = totals

    def encoded(self, text: bytes | None) -> tuple[bytes, float, Counter]:
        """The class of each word as a byte, the sum of the known words' shares, and how often each other word occurs."""
        words = words_of(text)
        numbers = np.fromiter(map(self.numbers.get, words, repeat(len(self.numbers))), np.int64, len(words))
        others = Counter(words[k] for k in np.flatnonzero(numbers == len(self.numbers)))
        return self.classes[numbers].astype(np.uint8).tobytes(), float(self.shares[numbers].sum()), others


def words_of(text: bytes | None) -> list[bytes]:
    return (text or b"").lower().split()


class WindowNetwork:
    """One hidden layer over the classes in the window, and a softmax over the class between them."""

    def __init__(self, weights: np.ndarray) -> None:
        self.flat = weights.astype(np.float32)
        ends = np.cumsum([np.prod(shape) for shape in self.shapes()])
        parts = np.split(self.flat, ends[:-1])
        self.inputs, self.bias, self.outputs, self.prior = (p.reshape(s) for p, s in zip(parts, self.shapes(), strict=True))
        self.squares = np.full(len(self.flat), 1e-4, np.float32)

    @staticmethod
    def shapes() -> list[tuple[int, ...]]:
        return [(len(WINDOW), CLASSES + 1, HIDDEN), (HIDDEN,), (HIDDEN, CLASSES), (CLASSES,)]

    @classmethod
    def untrained(cls, totals: np.ndarray) -> WindowNetwork:
        """Predicts every class as often as it occurs."""
        random = np.random.default_rng(0)
        parts = [random.normal(0, 0.1, shape).ravel() for shape in cls.shapes()[:-1]]
        prior = np.log((totals + 1) / (totals + 1).sum())
        return cls(np.concatenate([*parts, prior]))

    def predicted(self, around: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The hidden layer and the class probabilities for rows of window classes."""
        total = self.bias + self.inputs[0].take(around[0], axis=0)
        for k in range(1, len(WINDOW)):
            total += self.inputs[k].take(around[k], axis=0)
        hidden = np.tanh(total)
        chances = hidden @ self.outputs
        chances += self.prior
        chances -= chances.max(axis=1, keepdims=True)
        np.exp(chances, out=chances)
        chances /= (chances @ np.ones(CLASSES, np.float32))[:, None]
        return hidden, chances

    def learn(self, around: np.ndarray, classes: np.ndarray, rate: float = 0.05) -> None:
        """One step of adaptive gradient descent."""
        hidden, error = self.predicted(around)
        error[np.arange(len(classes)), classes] -= 1
        error /= len(classes)
        below = (error @ self.outputs.T) * (1 - hidden**2)
        # The slope of an input row is the sum over the places that have its class there.
        rows = (around + np.arange(len(WINDOW))[:, None] * (CLASSES + 1)).astype(np.uint16).ravel()
        order = np.argsort(rows, kind="stable")
        found, starts = np.unique(rows[order], return_index=True)
        inputs = np.zeros((len(WINDOW) * (CLASSES + 1), HIDDEN), np.float32)
        inputs[found] = np.add.reduceat(below.take(order % len(classes), axis=0), starts, axis=0)
        slope = np.concatenate([inputs.ravel(), below.sum(axis=0), (hidden.T @ error).ravel(), error.sum(axis=0)])
        self.squares += slope**2
        self.flat -= rate * slope / np.sqrt(self.squares)


def windows(classes: np.ndarray, places: np.ndarray) -> np.ndarray:
    """The classes around each of ``places``, one row per window position; beyond the text is a class of its own."""
    edge = max(map(abs, WINDOW))
    padded = np.full(len(classes) + 2 * edge, CLASSES)
    padded[edge:-edge] = classes
    return np.stack([padded[places + edge + offset] for offset in WINDOW])


def score(classes: np.ndarray, network: WindowNetwork) -> float:
    """The sum of the conditional log-probabilities of a text's classes."""
    total = 0.0
    for start in range(0, len(classes), BATCH):
        places = np.arange(start, min(start + BATCH, len(classes)))
        _, chances = network.predicted(windows(classes, places))
        own = chances[np.arange(len(places)), classes[places]]
        total += float(np.log(np.maximum(own, np.finfo(np.float32).tiny)).sum(dtype=np.float64))
    return total


def _count_words(texts: DataFrame) -> DataFrame:
    """(word, n) over all of ``texts``; tasks add up their own words first."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter = Counter()

        def handed_on() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(list(counts), pa.binary()), pa.array(list(counts.values()), pa.int64())], ["word", "n"])

        for batch in batches:
            for text in batch.column("text"):
                counts.update(words_of(text.as_py()))
                if len(counts) > COUNTED:
                    yield handed_on()
                    counts.clear()
        yield handed_on()

    return texts.mapInArrow(counted, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))


def learn_vocabulary(texts: DataFrame, size: int = VOCABULARY) -> tuple[Vocabulary, DataFrame]:
    """The most frequent words of ``texts`` (text, as bytes), at most ``size``, and the others as (word, share).

    The cut lies between two levels of frequency, so no task and not the driver
    gets more than ``size`` words.  ``share`` is the logarithm of a word's share
    of all the others.
    """
    counts = _count_words(texts).withColumn("level", F.floor(F.log2("n") * 16)).checkpoint()
    levels = counts.groupBy("level").agg(F.count("*").alias("words"), F.sum("n").alias("n")).orderBy(F.desc("level")).collect()
    taken, least = 0, None
    for row in levels:
        if taken + row["words"] > size:
            break
        taken, least = taken + row["words"], row["level"]
    rest_count = sum(row["n"] for row in levels if least is None or row["level"] < least)
    frequent = counts.where(F.col("level") >= least).collect() if taken else []
    others = counts.where(F.col("level") < least) if taken else counts
    ordered = sorted(((bytes(row["word"]), row["n"]) for row in frequent), key=lambda word: (-word[1], word[0]))
    return Vocabulary(ordered, rest_count), others.select("word", F.log(F.col("n") / F.lit(max(1, rest_count))).alias("share"))


def train(encoded: DataFrame, totals: np.ndarray, rounds: int = ROUNDS) -> WindowNetwork:
    """Train on every place of every row of ``encoded`` (classes), each round from the average of the last."""
    network = WindowNetwork.untrained(totals)
    for turn in range(rounds):

        def trained(batches: Iterator[pa.RecordBatch], turn: int = turn, weights: np.ndarray = network.flat) -> Iterator[pa.RecordBatch]:
            own = WindowNetwork(weights.copy())
            around, wanted, held, places_seen = [], [], 0, 0
            for batch in batches:
                for text in batch.column("classes"):
                    classes = np.frombuffer(text.as_py(), np.uint8)
                    for start in range(turn, len(classes), rounds * BATCH):
                        places = np.arange(start, min(start + rounds * BATCH, len(classes)), rounds)
                        around.append(windows(classes, places))
                        wanted.append(classes[places])
                        held += len(places)
                        if held >= BATCH:
                            own.learn(np.concatenate(around, axis=1), np.concatenate(wanted))
                            around, wanted, held, places_seen = [], [], 0, places_seen + held
            if held:
                own.learn(np.concatenate(around, axis=1), np.concatenate(wanted))
                places_seen += held
            if places_seen:
                weighted = own.flat.astype(np.float64) * places_seen
                yield pa.RecordBatch.from_pydict({"place": np.arange(len(weighted) + 1), "sum": np.append(weighted, places_seen)})

        summed = encoded.select("classes").mapInArrow(trained, "place long, sum double").groupBy("place").agg(F.sum("sum").alias("sum")).collect()
        if summed:
            sums = np.array([row["sum"] for row in sorted(summed, key=lambda row: row["place"])])
            network = WindowNetwork(sums[:-1] / sums[-1])
    return network


def _encoded(rows: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """``rows`` (row, doc_id, text) as (row, doc_id, classes, known, others), written once and read again."""
    shared = rows.sparkSession.sparkContext.broadcast(vocabulary)

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [shared.value.encoded(text.as_py()) for text in batch.column("text")]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("row"),
                    batch.column("doc_id"),
                    pa.array([classes for classes, _, _ in found], pa.binary()),
                    pa.array([known for _, known, _ in found], pa.float64()),
                    pa.array([list(others.items()) for _, _, others in found], pa.map_(pa.binary(), pa.int64())),
                ],
                ["row", "doc_id", "classes", "known", "others"],
            )

    kind = rows.schema["doc_id"].dataType.simpleString()
    path = fresh_folder(rows.sparkSession, "word-classes")
    rows.mapInArrow(encoded, f"row long, doc_id {kind}, classes binary, known double, others map<binary,bigint>").write.parquet(path)
    return rows.sparkSession.read.parquet(path)


def pseudo_likelihood(documents: DataFrame) -> DataFrame:
    """doc_id, ``n_words``, ``log_likelihood`` (summed) and ``per_word`` of every row of ``documents`` (doc_id, text).

    Words stand between ASCII white space; A-Z count as a-z.  NULL and empty
    texts have no words, a sum of 0 and a NULL mean.  Repeated rows weigh and are
    scored each time; other columns are ignored.
    """
    rows = documents.select(F.monotonically_increasing_id().alias("row"), "doc_id", F.col("text").cast("binary").alias("text"))
    vocabulary, others = learn_vocabulary(rows.select("text"))
    encoded = _encoded(rows, vocabulary)
    weights = train(encoded, vocabulary.totals).flat

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = WindowNetwork(weights)
        for batch in batches:
            texts = [np.frombuffer(text.as_py(), np.uint8) for text in batch.column("classes")]
            sums = pa.array([score(classes, own) for classes in texts], pa.float64())
            lengths = pa.array([len(classes) for classes in texts], pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch.column("row"), batch.column("doc_id"), lengths, pc.add(sums, batch.column("known"))], ["row", "doc_id", "n_words", "known"]
            )

    kind = rows.schema["doc_id"].dataType.simpleString()
    known = encoded.select("row", "doc_id", "classes", "known").mapInArrow(scored, f"row long, doc_id {kind}, n_words long, known double")
    rare = (
        encoded.select("row", F.explode("others").alias("word", "times"))
        .join(others, "word")
        .groupBy("row")
        .agg(F.sum(F.col("times") * F.col("share")).alias("rare"))
    )
    total = F.col("known") + F.coalesce("rare", F.lit(0.0))
    return known.join(rare, "row", "left").select(
        "doc_id", "n_words", total.alias("log_likelihood"), F.when(F.col("n_words") > 0, total / F.col("n_words")).alias("per_word")
    )


def document_likelihoods(spark: SparkSession, folder: str) -> DataFrame:
    """The pseudo-likelihood of every document under a network trained on all of them."""
    return pseudo_likelihood(read_table(spark, folder, "documents"))
