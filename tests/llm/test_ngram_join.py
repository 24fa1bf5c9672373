"""Groups of similar documents, and the search behind them, against all pairs."""

import numpy as np
import pyarrow as pa
import pytest
from rows import ODD_TEXTS, documents, prose

from urnaflow.llm import ngram_join, overlap_search, shingle_sets


def slow_set(text, words=5):
    found = "".join(c.lower() if c.isascii() else c for c in text or "").encode().split()
    return {tuple(found[k : k + words]) for k in range(max(1, len(found) - words + 1))} if found else set()


def slow_groups(sets, percent=80):
    """The smallest number that each set reaches over pairs with the wanted similarity."""
    group, where = list(range(len(sets))), {}
    for k, shingles in enumerate(sets):
        for shingle in shingles:
            where.setdefault(shingle, []).append(k)
    links = set()
    for k, shingles in enumerate(sets):
        for other in {n for shingle in shingles for n in where[shingle]}:
            if 100 * len(shingles & sets[other]) >= percent * len(shingles | sets[other]):
                links.add((k, other))
    while True:
        before = list(group)
        for a, b in links:
            group[a] = group[b] = min(group[a], group[b])
        if group == before:
            return group


def edited(seed, words, every, count):
    """Texts that each differ from the one before in one more word."""
    text = prose(seed, words).split()
    for k in range(count):
        text[(k * every) % words] = f"new{k}"
        yield " ".join(text)


def test_sets_of_hashes_are_those_of_words():
    texts = [*ODD_TEXTS, "a b c d e", "A b\x0bc d\x1c e\x00 f", "x" * 256 + " " + "y" * 257, "a b c d", "é" * 130 + " b", prose(3, 9) * 2]
    for words in (1, 3, 5):
        found = list(shingle_sets.shingle_sets(pa.array(texts), words))
        assert [len(x) for x in found] == [len(slow_set(text, words)) for text in texts]
        assert all((np.diff(x.view(np.int64).astype(object) % 2**64) > 0).all() for x in found)
    parts = [next(shingle_sets.shingle_sets(pa.array([text]), 5)) for text in texts]
    assert all((a == b).all() for a, b in zip(parts, shingle_sets.shingle_sets(pa.array(texts), 5), strict=True))


@pytest.mark.parametrize("percent", [50, 80, 100])
def test_search_finds_all_similar_sets(percent):
    rng = np.random.default_rng(percent)
    common = rng.integers(0, 2**63, 60)
    sets = [np.unique(np.append(rng.choice(common, rng.integers(1, 50), replace=False), rng.integers(0, 90, 9))).astype(np.uint64) for _ in range(400)]
    sets += [np.delete(sets[k], slice(k % 5)) for k in range(200) if len(sets[k]) > 5]
    lists, plain = overlap_search.InvertedLists(sets), [set(x.tolist()) for x in sets]
    for k in range(0, len(sets), 7):
        near = [n for n, other in enumerate(plain) if 100 * len(plain[k] & other) >= percent * len(plain[k] | other)]
        assert lists.similar(sets[k], percent).tolist() == near
    assert overlap_search.similar_groups(sets, percent).tolist() == slow_groups(plain, percent)


@pytest.mark.parametrize("piece_shingles", [300, 2_000_000])
def test_groups_match_all_pairs(spark, piece_shingles):
    passage = prose(70, 60)
    texts = [*ODD_TEXTS, "a b c", "A  b\tc", "a b c d", *edited(71, 90, 11, 40), *edited(72, 120, 17, 12)]
    texts += [f"{passage} {prose(k, 12)}" for k in range(80, 120)] + [f"{passage} {prose(k, 50)}" for k in range(80, 100)]
    docs = documents(spark, texts)
    groups = slow_groups([slow_set(text) for text in texts])
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in ngram_join.similar_documents(docs, piece_shingles=piece_shingles).collect()}
    assert got == {k + 1: (len(slow_set(text)), groups[k] + 1) for k, text in enumerate(texts)}


def test_missing_and_repeated_ids(spark):
    text = prose(5, 80)
    rows = [(None, text, "x"), (7, text + " more", "x"), (7, prose(6, 50), "x"), (4, "more " + text, "x"), (None, "alone here", "x"), (None, None, "x")]
    docs = spark.createDataFrame([*rows, rows[1]], "doc_id long, text string, set string")
    got = sorted(str(tuple(r)) for r in ngram_join.similar_documents(docs).collect())
    assert got == sorted(["(None, 76, 4)", "(7, 77, 4)", "(7, 77, 4)", f"(7, {len(slow_set(prose(6, 50)))}, 7)", "(4, 77, 4)", "(None, 1, None)", "(None, 0, None)"])


def test_no_rows(spark):
    assert ngram_join.similar_documents(documents(spark, [])).count() == 0


def test_whole_table_matches_all_pairs(spark, tables_dir):
    docs = sorted(tuple(r) for r in spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text").collect())
    groups = slow_groups([slow_set(text) for _, text in docs])
    got = {r.doc_id: r.component_id for r in ngram_join.similar_document_groups(spark, tables_dir).collect()}
    assert got == {doc: docs[groups[k]][0] for k, (doc, _) in enumerate(docs)}
