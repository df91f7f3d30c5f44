"""The whole way from documents to shards, and each stage on odd tables.

All texts are made up for the tests.
"""

import numpy as np
import pytest

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, row string, slot string, score string"
BENCHMARK = "item_id long, text string"


def words(seed, count):
    """Random words of letters, so that the texts have a language."""
    letters = np.random.default_rng(seed).choice(list("abcdefghij"), (count, 5))
    return " ".join(map("".join, letters))


ITEM = words(500, 40) + "."


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """30 clean documents, 5 copies of the first, 2 that quote a benchmark item, and 3 without letters."""
    clean = [words(k, 80) for k in range(30)]
    texts = [*clean, *[clean[0]] * 5, f"{words(600, 50)} {ITEM} {words(601, 50)}", ITEM, None, "", "12 34 !"]
    rows = [(k, text, None if k % 5 == 4 else "en", None if k % 7 == 0 else f"s{k % 2}", None, "x", None, "x") for k, text in enumerate(texts)]
    path = str(tmp_path_factory.mktemp("corpus"))
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([(1, ITEM), (2, None)], BENCHMARK).write.parquet(f"{path}/benchmark.parquet")
    return path


def test_only_clean_documents_reach_the_mix(spark, folder):
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    columns = documents.columns
    for _, stage in corpus_pipeline.STAGES[:3]:
        documents = stage(spark, documents, folder)
        assert documents.columns == columns
    assert sorted(row.doc_id for row in documents.collect()) == list(range(30))


def test_every_shard_of_the_mix_has_slots_without_gaps(spark, folder):
    rows = corpus_pipeline.run(spark, folder).collect()
    assert {row.doc_id for row in rows} <= set(range(30))
    slots = {}
    for row in rows:
        slots.setdefault(row.shard, []).append(row.slot)
    assert all(sorted(found) == list(range(len(found))) for found in slots.values())


@pytest.mark.parametrize("texts", [[], [None, None], ["", None, " "]], ids=["no rows", "only NULL", "blank"])
def test_stages_take_tables_without_words(spark, folder, texts):
    documents = spark.createDataFrame([(None, text, None, None, None, None, None, None) for text in texts], SCHEMA)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, documents, folder).count() <= len(texts)
