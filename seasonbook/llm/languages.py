"""The languages of a document, as a mixture.

A document's letter trigrams are taken as drawn from several languages at once.
Expectation-maximisation estimates each language's share.  Sets of the one, two,
... largest languages are then compared by their log-likelihood less a penalty
for each further language, and the best set is kept.

The model is one table of trigram counts per language, summed over all labelled
documents.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from seasonbook.llm.tables import packed, read_table, unpacked

UNDETERMINED = "und"
#: Trigrams are hashed to this many numbers; the model holds so many counts per language.
GRAMS = 4096
#: Documents whose shares are estimated together: 16 KiB each.
TOGETHER = 128
STEPS, MORE_STEPS = 15, 5


@cache
def _letters() -> np.ndarray:
    """For each code point the lower-case letter it stands for, or 0."""
    table = np.zeros(sys.maxunicode + 1, np.uint32)
    for code in range(len(table)):
        if (letter := chr(code)).isalpha():
            table[code] = ord(letter.lower()[0])
    return table


def gram_counts(text: str | None) -> np.ndarray:
    """How often each hashed trigram occurs; its middle is a letter, its ends a letter or a word's edge."""
    codes = np.frombuffer(f" {text or ''} ".encode("utf-32-le", "surrogatepass"), np.uint32)
    letters = _letters()[codes]
    middle = np.flatnonzero(letters[1:-1])
    mixed = (letters[middle] * np.uint32(0x9E3779B1)) ^ (letters[middle + 1] * np.uint32(0x85EBCA77)) ^ (letters[middle + 2] * np.uint32(0xC2B2AE3D))
    return np.bincount((mixed * np.uint32(0x27D4EB2F)) >> np.uint32(20), minlength=GRAMS)


class LanguageModel:
    """Trigram probabilities of each language."""

    def __init__(self, languages: list[str], counts: np.ndarray) -> None:
        self.languages = languages
        smoothed = counts + 0.5
        self.grams = (smoothed / smoothed.sum(axis=1, keepdims=True)).astype(np.float32)

    def shares(self, counts: np.ndarray, penalty: float) -> np.ndarray:
        """Each language's share of each row of ``counts``; languages outside the chosen set have none.

        A further language must raise the log-likelihood by ``penalty`` times
        the logarithm of the number of trigrams.
        """
        counts = counts.astype(np.float32)
        total = np.maximum(counts.sum(axis=1, keepdims=True), 1)

        def improved(shares: np.ndarray, steps: int) -> np.ndarray:
            for _ in range(steps):
                shares = shares * ((counts / np.maximum(shares @ self.grams, 1e-30)) @ self.grams.T) / total
            return shares

        size = len(self.languages)
        full = improved(np.full((len(counts), size), 1 / size, np.float32), STEPS)
        place = np.argsort(np.argsort(-full, axis=1, kind="stable"), axis=1, kind="stable")
        best, best_value = full, np.full(len(counts), -np.inf)
        for languages in range(1, size + 1):
            kept = np.where(place < languages, np.maximum(full, 1e-6), 0)
            kept = improved(kept / kept.sum(axis=1, keepdims=True), MORE_STEPS if languages > 1 else 0)
            fit = (counts * np.log(np.maximum(kept @ self.grams, 1e-30))).sum(axis=1, dtype=np.float64)
            value = fit - penalty * (languages - 1) * np.log(total[:, 0])
            better = value > best_value
            best, best_value = np.where(better[:, None], kept, best), np.where(better, value, best_value)
        return best

    def fits(self, counts: np.ndarray, shares: np.ndarray, penalty: float) -> np.ndarray:
        """Whether each row of ``counts`` looks like its mixture of languages rather than like trigrams drawn evenly.

        Even trigrams must be likelier by as much as a further language must
        gain, so a text too short to tell counts as fitting.
        """
        total = counts.sum(axis=1)
        gain = (counts * np.log(np.maximum(shares @ self.grams, 1e-30) * GRAMS)).sum(axis=1, dtype=np.float64)
        return gain >= -penalty * np.log(np.maximum(total, 1))


def train(labelled: DataFrame) -> LanguageModel | None:
    """A model from every row of ``labelled`` (text, lang) whose text and lang are not NULL; None if there are none.

    Each task sends one count per language and trigram, and the driver gets
    their sums: GRAMS numbers per language.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            for language, text in zip(batch.column("lang").to_pylist(), batch.column("text"), strict=True):
                counts = gram_counts(text.as_py())
                sums[language] = sums[language] + counts if language in sums else counts
        for language, counts in sums.items():
            grams = np.flatnonzero(counts)
            yield pa.RecordBatch.from_pydict({"lang": [language] * len(grams), "gram": grams, "n": counts[grams]})

    rows = labelled.where("text IS NOT NULL AND lang IS NOT NULL").select("lang", "text")
    summed = rows.mapInArrow(count, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n")).collect()
    languages = sorted({row["lang"] for row in summed})
    if not languages:
        return None
    place = {language: k for k, language in enumerate(languages)}
    counts = np.zeros((len(languages), GRAMS))
    for row in summed:
        counts[place[row["lang"]], row["gram"]] = row["n"]
    return LanguageModel(languages, counts)


def _marked(rows: DataFrame, model: LanguageModel | None, penalty: float) -> DataFrame:
    """``rows`` (row, text) as (row, lang_pred, score, shares, fits).

    ``fits`` is false for texts without a letter and for those that no set of
    the model's languages explains; without a model every lettered text fits.
    """

    def of_texts(texts: pa.Array) -> Iterator[tuple]:
        for start in range(0, len(texts), TOGETHER):
            counts = np.stack([gram_counts(text.as_py()) for text in texts[start : start + TOGETHER]])
            lettered = counts.any(axis=1)
            if model is None:
                yield from ((UNDETERMINED, 0.0, [], bool(has_letter)) for has_letter in lettered)
                continue
            mixtures = model.shares(counts, penalty)
            for has_letter, shares, fits in zip(lettered, mixtures, model.fits(counts, mixtures, penalty), strict=True):
                if not has_letter:
                    yield UNDETERMINED, 0.0, [], False
                    continue
                first = int(np.argmax(shares))
                found = [(model.languages[k], float(shares[k])) for k in np.flatnonzero(shares)]
                yield model.languages[first], min(1.0, float(shares[first])), found, bool(fits)

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                kinds = [pa.string(), pa.float64(), pa.map_(pa.string(), pa.float64()), pa.bool_()]
                columns = zip(*of_texts(batch.column("text")), strict=True)
                added = [pa.array(values, kind) for values, kind in zip(columns, kinds, strict=True)]
                yield pa.RecordBatch.from_arrays([batch.column("row"), *added], ["row", "lang_pred", "score", "shares", "fits"])

    kind = rows.schema["row"].dataType.simpleString()
    return rows.mapInArrow(of_batches, f"row {kind}, lang_pred string, score double, shares map<string,double>, fits boolean")


def identify(documents: DataFrame, model: LanguageModel | None, penalty: float = 8.0) -> DataFrame:
    """``documents`` (text, ...) with ``lang_pred``, its ``score`` and ``shares``.

    ``lang_pred`` is the language with the largest share and ``score`` that
    share; ``shares`` maps each language of the chosen set to its share.  Texts
    that are NULL or hold no letter, and all texts without a model, get ``und``
    with a score of 0 and no shares.  Only the text decides.  Columns of
    ``documents`` with these names are replaced.
    """

    marked = _marked(documents.select(packed(documents).alias("row"), "text"), model, penalty)
    return unpacked(marked, "row", documents.columns, {name: F.col(name) for name in ("lang_pred", "score", "shares")})


def is_held_out(doc_id: Column) -> Column:
    """A fixed quarter of all ids, from which no model learns."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 4 == 2, F.lit(False))


def keep_identified(documents: DataFrame, penalty: float = 8.0) -> DataFrame:
    """``documents`` (text, lang, ...) without those that are in no known language, columns unchanged.

    A document goes if its text has no letter, or if no set of languages fits
    it.  Texts in several languages stay, whatever their shares.  The model
    learns from the labels of all documents; if there are none, every text with
    a letter stays.
    """
    marked = _marked(documents.select(packed(documents).alias("row"), "text"), train(documents), penalty)
    return unpacked(marked.where("fits"), "row", documents.columns)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The predicted language of every document, by a model that learns from those that are not held out."""
    documents = read_table(spark, folder, "documents")
    model = train(documents.where(~is_held_out(F.col("doc_id"))))
    found = _marked(documents.select(F.struct("doc_id").alias("row"), "text"), model, penalty=8.0)
    return found.select("row.doc_id", is_held_out(F.col("row.doc_id")).alias("held_out"), "lang_pred", "score", "shares")
