"""The filter audit, the set similarity join and the ranked search against brute force.

All texts are made up for the tests.
"""

import math
import re
from collections import Counter
from itertools import permutations

import numpy as np
import pytest

from seasonbook.llm import filter_audit, search, set_join, term_matrix

SCHEMA = "doc_id long, text string, lang string, key string, word string, score string, shard string, n string"


def words(seed, count, distinct=300):
    return " ".join(f"w{k}" for k in np.random.default_rng(seed).zipf(1.3, count) % distinct)


def edited(text, seed, changes):
    split = text.split()
    for at in np.random.default_rng(seed).choice(len(split), changes, replace=False):
        split[at] = f"x{seed}y{at}"
    return " ".join(split)


BASE = " ".join(f"b{k}" for k in range(200))


@pytest.fixture(scope="module")
def documents(spark):
    """NULL, empty, blank, short, symbol-filled and repeated texts, one long text, near copies, and columns with clashing names."""
    texts = [None, "", " \n\t", "one", "Two Words", "THREE | SHOUTED WORDS", "$ & café ÉTÉ \U0001f600", words(1, 20_000), "one"]
    texts += [words(k, 250, 2000) for k in range(10, 30)] + [BASE, BASE.upper()] + [edited(BASE, k, k) for k in range(1, 14)] * 2
    rows = [(k, text, [None, "", "en", "fr"][k % 4], *"xxxxx") for k, text in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[12], rows[12]], SCHEMA).repartition(3)


def test_term_matrix_counts_every_word(spark, documents, monkeypatch):
    monkeypatch.setattr(term_matrix, "SHARD_CELLS", 500)
    matrix, dictionary = term_matrix.term_matrix(documents.selectExpr("doc_id AS key", "text"))
    numbers = {row.number: bytes(row.word).decode() for row in dictionary.collect()}
    assert len(set(numbers.values())) == len(numbers)
    found = Counter()
    for row in matrix.collect():
        terms, times, start = np.frombuffer(row.terms, "<i8"), np.frombuffer(row.times, "<i4"), 0
        for key, end in zip(row["keys"], np.frombuffer(row.ends, "<i8"), strict=True):
            found[key, tuple(sorted((numbers[t], n) for t, n in zip(terms[start:end].tolist(), times[start:end].tolist(), strict=True)))] += 1
            start = end
    texts = [(row.doc_id, re.findall(r"[^\x20\x09-\x0D]+", row.text or "")) for row in documents.collect()]
    assert found == Counter((key, tuple(sorted(Counter(split).items()))) for key, split in texts)


def test_filter_audit_matches_applying_every_order(spark, documents):
    labels = spark.createDataFrame([(k, int(k % 3 == 0), int(k % 5 == 0)) for k in range(40)] + [(3, None, 1)], "doc_id long, quality int, toxic int")
    rows = documents.selectExpr("doc_id", "text", "coalesce(lang, '') AS part").collect()
    first = {}
    for row in rows:
        first[row.text or ""] = min(first.get(row.text or "", row.doc_id), row.doc_id)
    fails = []
    for row in rows:
        text, split = row.text or "", (row.text or "").split()
        failed = [len(split) < 200, 2 * len(set(split)) < len(split), 100 * len(re.findall("[A-Z]", text)) > 3 * len(text)]
        failed += [bool(re.search("[#$%&*|]", text)), first[text] < row.doc_id]
        letters = {letter for letter, fail in zip("ABCDE", failed, strict=True) if fail}
        fails.append((row.part, letters, row.doc_id < 40 and row.doc_id % 3 == 0, row.doc_id < 40 and (row.doc_id % 5 == 0 or row.doc_id == 3)))
    expected, total = {}, Counter()
    for part in {part for part, *_ in fails}:
        for order in map("".join, permutations("ABCDE")):
            left, gone = [row for row in fails if row[0] == part], []
            for step, letter in enumerate(order, 1):
                removed, redundant = [row for row in left if letter in row[1]], sum(letter in row[1] for row in gone)
                left, gone = [row for row in left if letter not in row[1]], gone + removed
                unique = sum(row[0] == part and row[1] == {letter} for row in fails)
                expected[part, order, step] = (len(left), len(removed), redundant, unique, sum(r[2] for r in removed), sum(r[3] for r in removed))
                total[part, letter] += len(removed)
    found = filter_audit.filter_interactions(filter_audit.failed_filters(documents.selectExpr("*", "coalesce(lang, '') AS part"), labels)).collect()
    assert len(found) == len(expected)
    for row in found:
        key = (row.part, row.filter_order, row.step)
        assert tuple(row)[3:] == (*expected[key], total[row.part, row.filter_order[row.step - 1]]), key
    nothing = documents.selectExpr("*", "lang AS part").limit(0)
    assert filter_audit.filter_interactions(filter_audit.failed_filters(nothing, labels)).isEmpty()


def shingles(text):
    split = (text or "").lower().split()
    return {tuple(split[k : k + 4]) for k in range(max(1, len(split) - 3))} if split else set()


@pytest.mark.parametrize("node_sets", [512, 4], ids=["whole nodes", "split nodes"])
def test_set_join_matches_all_pairs(documents, monkeypatch, node_sets):
    monkeypatch.setattr(set_join, "NODE_SETS", node_sets)
    rows = documents.select("doc_id", "text").collect()
    sets = {row.doc_id: shingles(row.text) for row in rows}
    group = {k: k for k in sets}
    linked = {a: [b for b in sets if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])] for a in sets}
    for _ in sets:
        group = {a: min(group[b] for b in [a, *linked[a]]) for a in sets}
    found = set_join.similar_documents(documents).collect()
    assert Counter((r.doc_id, r.n_shingles, r.component_id) for r in found) == Counter((r.doc_id, len(sets[r.doc_id]), group[r.doc_id]) for r in rows)
    assert set_join.similar_documents(documents.limit(0)).isEmpty()


@pytest.mark.parametrize("shard_documents", [1 << 16, 7], ids=["one shard", "many shards"])
def test_search_matches_scoring_every_document(spark, documents, monkeypatch, shard_documents):
    monkeypatch.setattr(search, "SHARD_DOCUMENTS", shard_documents)
    monkeypatch.setattr(search, "BLOCK", 4)
    items = [(1, "w1, W2 w3-w4"), (2, None), (3, ""), (4, "nowhere"), (5, "b1 b2 b3 b3 x1y1"), (6, words(12, 60, 2000)), (6, "café ÉtÉ"), (None, "one")]

    def terms(text):
        lower = (text or "").translate({k: k + 32 for k in range(65, 91)})
        return Counter(re.findall("[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+", lower))

    rows = [(row.doc_id, terms(row.text)) for row in documents.collect()]
    many, total = sum(bool(t) for _, t in rows), sum(t.total() for _, t in rows)
    holding = Counter(term for _, t in rows for term in t)
    expected = Counter()
    for item_id, text in items:
        scores = []
        for doc_id, own in rows:
            length = 25 + 75 * own.total() * many // total
            weights = {t: math.floor(1000 * math.log((2 * many + 2) / (2 * holding[t] + 1))) for t in own}
            score = sum(n * weights[t] * (10**9 * own[t] // (1000 * own[t] + 8 * length)) for t, n in terms(text).items() if t in own)
            scores += [(-score, doc_id)] if score else []
        expected.update((item_id, rank, doc_id, -score) for rank, (score, doc_id) in enumerate(sorted(scores)[:10], 1))
    table = spark.createDataFrame(items, "item_id long, text string")
    assert Counter(tuple(row) for row in search.search(documents, table).collect()) == expected
    assert search.search(documents.limit(0), table).isEmpty() and search.search(documents, table.limit(0)).isEmpty()
