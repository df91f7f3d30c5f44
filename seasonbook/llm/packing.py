"""Token ids on disk in as few bits as the vocabulary needs.

Documents are encoded in the order of their ids and packed into blocks of whole
documents: every id takes the same number of bits, so any range of a block can
be unpacked by itself, with numpy.  A block is one row of a Parquet table, so
blocks are written and committed by Spark on any shared file system.

A row holds the ``part`` and ``block`` numbers, ``before`` (ids of the part
before the block), ``doc_ids``, ``ends`` (where each document ends in the block)
and ``packed``, the bits.
"""

from __future__ import annotations

import os
import zlib
from array import array
from collections.abc import Iterator
from functools import cache
from string import punctuation

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from seasonbook.llm.tables import read_table
from seasonbook.workspace import fresh_folder

END_ID = 1
BLOCK_IDS = 1 << 18
#: Bytes of text encoded together, each different word once.
TOGETHER = 8 << 20
#: Words given to the tokenizer at once.
WORDS_TOGETHER = 1000


def bits_needed(vocabulary: int) -> int:
    return max(1, (vocabulary - 1).bit_length())


def pack(ids: np.ndarray, width: int) -> bytes:
    """``ids`` in ``width`` bits each, lowest bit first."""
    held = np.ascontiguousarray(ids, "<u4").view(np.uint8).reshape(-1, 4)
    if width % 8 == 0:
        return held[:, : width // 8].tobytes()
    bits = np.unpackbits(held, axis=1, bitorder="little")
    return np.packbits(bits[:, :width], bitorder="little").tobytes()


def unpack(packed: bytes, width: int, start: int, stop: int) -> np.ndarray:
    """Ids ``start`` to ``stop`` of a packed block, reading only their bytes."""
    first = start * width // 8
    data = np.frombuffer(packed, np.uint8, -(-stop * width // 8) - first, first)
    if width % 8 == 0:
        held = np.zeros((stop - start, 4), np.uint8)
        held[:, : width // 8] = data.reshape(-1, width // 8)
        return held.view("<u4").ravel()
    skipped = start * width - first * 8
    bits = np.unpackbits(data, bitorder="little")[skipped : skipped + (stop - start) * width].reshape(-1, width)
    whole = np.zeros((stop - start, 32), np.uint8)
    whole[:, :width] = bits
    return np.packbits(whole, axis=1, bitorder="little").view("<u4").ravel()


class WordEncoder:
    """Encodes texts as the tokenizer does, but each word between white space only once.

    Right for tokenizers that drop white space and never join characters across it.

    Most words are letters with or without punctuation after them.  Where the
    tokenizer splits these into the letters and the punctuation, its model gets
    both directly, and each only once: "word", "Word" and "word," share their work.
    """

    def __init__(self, tokenizer_json: str) -> None:
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        # The model spells each byte as one character: itself if printable, else the next one from 256 on.
        printable = set(ByteLevel.alphabet())
        hidden = [byte for byte in range(256) if chr(byte) not in printable]
        self.spelling = {byte: 256 + k for k, byte in enumerate(hidden)}
        splitter = self.tokenizer.pre_tokenizer
        split = [piece for piece, _ in splitter.pre_tokenize_str("a\u00e9.,")] if splitter and self.tokenizer.normalizer else []
        self.splits_punctuation = split == [self._spelled("a\u00e9"), ".,"]

    def _spelled(self, piece: str) -> str:
        return piece if piece.isascii() else piece.encode().decode("latin-1").translate(self.spelling)

    def _normal(self, words: pa.Array) -> pa.Array:
        joined = pc.binary_join(pa.ListArray.from_arrays([0, len(words)], words), " ")[0].as_py()
        return pc.split_pattern(pa.array([self.tokenizer.normalizer.normalize_str(joined)], words.type), " ").values

    def _word_ids(self, words: pa.Array) -> pa.ListArray:
        """The ids of each of these different words."""
        lettered = np.zeros(len(words), bool)
        pieces = words.slice(0, 0)
        if self.splits_punctuation:
            letters = pc.utf8_rtrim(words, characters=punctuation)
            lettered = pc.utf8_is_alpha(letters).to_numpy(zero_copy_only=False)
            letters = letters.filter(pa.array(lettered)).dictionary_encode()
            normal = self._normal(letters.dictionary).take(letters.indices)
            # Some capitals become a letter and a mark, which the tokenizer splits.
            still = pc.utf8_is_alpha(normal)
            lettered[lettered] = still.to_numpy(zero_copy_only=False)
            ends = pc.replace_substring_regex(words.filter(pa.array(lettered)), "^[^[:punct:]]+", "")
            pieces = pa.concat_arrays([normal.filter(still), ends])
        pieces = pieces.dictionary_encode()
        others = words.filter(pa.array(~lettered))
        # A word is two entries of this table: letters and punctuation, or the whole word and nothing.
        ids, ends = array("I"), array("i", [0])
        for piece in pieces.dictionary:
            ids.extend([token.id for token in self.tokenizer.model.tokenize(self._spelled(piece.as_py()))])
            ends.append(len(ids))
        for start in range(0, len(others), WORDS_TOGETHER):
            for found in self.tokenizer.encode_batch_fast(others.slice(start, WORDS_TOGETHER).to_pylist(), add_special_tokens=False):
                ids.extend(found.ids)
                ends.append(len(ids))
        ends.append(len(ids))
        table = pa.ListArray.from_arrays(np.asarray(ends), np.asarray(ids))
        places = np.full((len(words), 2), len(table) - 1, np.int32)
        places[lettered] = pieces.indices.to_numpy().reshape(2, -1).T
        places[~lettered, 0] = len(pieces.dictionary) + np.arange(len(others))
        found = table.take(pa.array(places.ravel()))
        return pa.ListArray.from_arrays(found.offsets[::2], found.values)

    def encode(self, texts: pa.Array) -> list[np.ndarray]:
        """The ids of each text; NULL texts are empty."""
        split = pc.ascii_split_whitespace(texts.fill_null(""))
        words = split.values.dictionary_encode()
        found = self._word_ids(words.dictionary).take(words.indices)
        ids, ends = found.values.to_numpy(), found.offsets.to_numpy()[split.offsets.to_numpy()]
        return [ids[start:end] for start, end in zip(ends[:-1], ends[1:], strict=True)]


def _slices(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """``batch`` in slices of about ``TOGETHER`` bytes of text."""
    sizes = np.cumsum(pc.binary_length(batch.column("text")).fill_null(0).to_numpy())
    cuts = [0, *(np.flatnonzero(np.diff(sizes // TOGETHER)) + 1).tolist(), batch.num_rows]
    return (batch.slice(start, stop - start) for start, stop in zip(cuts[:-1], cuts[1:], strict=True) if start < stop)


@cache
def _encoder(tokenizer_json: str) -> WordEncoder:
    """One encoder per worker process, as loading a tokenizer takes long."""
    return WordEncoder(tokenizer_json)


def write_tokens(documents: DataFrame, path: str, tokenizer_json: str, end_id: int = END_ID) -> None:
    """Encode ``documents`` (doc_id, text) and write their ids to the Parquet folder ``path``, which must not exist.

    ``end_id`` follows each document.  NULL texts are empty.  Documents are in
    ascending order of doc_id, NULL first; rows of one doc_id are ordered by text
    and stay apart.  Other columns are ignored.
    """
    spark = documents.sparkSession
    width = bits_needed(max(Tokenizer.from_str(tokenizer_json).get_vocab_size(), end_id + 1))
    shared = spark.sparkContext.broadcast(tokenizer_json)

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        encoder = _encoder(shared.value)
        part = TaskContext.get().partitionId()
        block, before = 0, 0
        doc_ids: list = []
        texts: list[np.ndarray] = []
        end = np.array([end_id], "<u4")

        def written() -> pa.RecordBatch:
            ends = np.cumsum([len(ids) for ids in texts])
            row = {"part": part, "block": block, "before": before, "width": width, "doc_ids": doc_ids, "ends": ends.tolist()}
            return pa.RecordBatch.from_pylist([row | {"packed": pack(np.concatenate(texts), width)}], schema)

        kind = pa.int64()
        held = 0
        schema = None
        for batch in batches:
            if schema is None:
                kind = batch.schema.field("doc_id").type
                schema = pa.schema(
                    [("part", pa.int32()), ("block", pa.int32()), ("before", pa.int64()), ("width", pa.int32())]
                    + [("doc_ids", pa.list_(kind)), ("ends", pa.list_(pa.int64())), ("packed", pa.binary())]
                )
            encodings = ((rows, encoder.encode(rows.column("text"))) for rows in _slices(batch))
            for doc_id, ids in (pair for rows, found in encodings for pair in zip(rows.column("doc_id").to_pylist(), found, strict=True)):
                doc_ids.append(doc_id)
                texts.append(np.concatenate([ids, end]))
                held += len(texts[-1])
                if held >= BLOCK_IDS:
                    yield written()
                    block, before, held = block + 1, before + held, 0
                    doc_ids, texts = [], []
        if texts:
            yield written()

    rows = documents.select("doc_id", F.col("text").cast("string").alias("text"))
    kind = rows.schema["doc_id"].dataType.simpleString()
    ordered = rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    columns = f"part int, block int, before long, width int, doc_ids array<{kind}>, ends array<long>, packed binary"
    ordered.mapInArrow(encoded, columns).write.parquet(path)


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """The documents written to ``path``: doc_id, ``start`` (ids of all documents before it) and ``ids``, its end id included."""
    blocks = spark.read.parquet(path)
    parts = blocks.groupBy("part").agg(F.sum(F.element_at("ends", -1)).alias("ids"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = parts.select("part", F.coalesce(F.sum("ids").over(earlier), F.lit(0)).alias("offset"))
    kind = blocks.schema["doc_ids"].dataType.elementType.simpleString()

    def opened(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                block = {name: batch.column(name)[row].as_py() for name in batch.schema.names}
                ids = unpack(block["packed"], block["width"], 0, block["ends"][-1])
                ends = np.array(block["ends"], np.int64)
                starts = np.concatenate([[0], ends[:-1]])
                listed = pa.LargeListArray.from_arrays(np.concatenate([[0], ends]), pa.array(ids.view(np.int32)))
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(block["doc_ids"], batch.schema.field("doc_ids").type.value_type),
                        pa.array(starts + block["before"] + block["offset"]),
                        listed.cast(pa.list_(pa.int32())),
                    ],
                    ["doc_id", "start", "ids"],
                )

    return blocks.join(offsets, "part").mapInArrow(opened, f"doc_id {kind}, start long, ids array<int>")


def token_digests(tokens: DataFrame) -> DataFrame:
    """Per document of ``read_tokens``: doc_id, start, n_tokens and the CRC-32 of its ids as little-endian 32-bit numbers."""

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = [np.asarray(row.values, "<u4") for row in batch.column("ids")]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"),
                    batch.column("start"),
                    pa.array([len(x) for x in ids], pa.int64()),
                    pa.array([zlib.crc32(x.tobytes()) for x in ids], pa.int64()),
                ],
                ["doc_id", "start", "n_tokens", "ids_crc32"],
            )

    kind = tokens.schema["doc_id"].dataType.simpleString()
    return tokens.mapInArrow(summed, f"doc_id {kind}, start long, n_tokens long, ids_crc32 long")


def document_tokens(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """Write all documents as packed token ids to the shared folder and read them back, one digest row each.

    ``tokenizer`` is the path of a tokenizer file; by default, the lower-casing
    word tokenizer in the folder that TOKENIZER_DIR names.
    """
    with open(tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        tokenizer_json = file.read()
    path = fresh_folder(spark, "tokens")
    write_tokens(read_table(spark, folder, "documents"), path, tokenizer_json)
    return token_digests(read_tokens(spark, path))
