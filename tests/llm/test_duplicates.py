"""Near-duplicates, repeated passages and benchmark items against brute force."""

import hashlib
from collections import Counter

import numpy as np
import xxhash
from rows import ODD_TEXTS, documents, prose

from urnaflow.llm import decontamination, repeats, simhash_dedup, substrings
from urnaflow.llm.components import connected_components


def slow_fingerprint(text):
    words = "".join(c.lower() if c.isascii() else c for c in text or "").encode().split()
    shingles = [b" ".join(words[k : k + 3]) for k in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(x, 42) for x in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_every_close_pair_shares_a_key():
    rng = np.random.default_rng(5)
    prints = rng.integers(0, 2**63, 300, dtype=np.uint64)
    near = prints.copy()
    for k in range(300):
        for bit in rng.choice(64, k % 4, replace=False):
            near[k] ^= np.uint64(1) << np.uint64(bit)
    stored = set(zip(*(x.tolist() for x in simhash_dedup._keys(prints, fuzzy=False)), strict=True))
    sought = set(zip(*(x.tolist() for x in simhash_dedup._keys(near, fuzzy=True)), strict=True))
    assert {row for row, _ in stored & sought} == set(range(300))


def test_near_duplicates_match_brute_force(spark):
    base = prose(3, 400).split()
    changed = [" ".join([*base[:k], "other", *base[k + 1 :]]) for k in range(0, 390, 13)]
    texts = [*ODD_TEXTS, " ".join(base), *changed, *(prose(k, 60) for k in range(10, 30))]
    got = {r.doc_id: r for r in simhash_dedup.near_duplicates(documents(spark, texts)).collect()}
    prints = {k + 1: slow_fingerprint(text) for k, text in enumerate(texts)}
    group = {k: k for k in prints}
    for _ in prints:
        for a in prints:
            group[a] = min(group[b] for b in prints if (prints[a] ^ prints[b]).bit_count() <= 3)
    assert {k: (r.fingerprint, r.component_id) for k, r in got.items()} == {k: (f"{prints[k]:016x}", group[k]) for k in prints}


def test_components_of_a_long_chain_and_a_hub(spark):
    links = [(k, k + 1) for k in range(10, 60)] + [(k, 100) for k in range(101, 140)] + [(7, 7)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {k: 10 for k in range(10, 61)} | {k: 100 for k in range(100, 140)}


def slow_removal(texts, length):
    data = [(text or "").encode() for text in texts]
    seen = Counter(x[k : k + length] for x in data for k in range(len(x) - length + 1))
    for text in data:
        gone = np.zeros(len(text), bool)
        for k in range(len(text) - length + 1):
            if seen[text[k : k + length]] > 1:
                gone[k : k + length] = True
        runs = int((np.diff(gone.astype(int), prepend=0) == 1).sum())
        yield len(text), int(gone.sum()), runs, hashlib.sha256(np.frombuffer(text, np.uint8)[~gone].tobytes()).hexdigest()


def test_repeated_passages_match_brute_force(spark):
    passage = prose(4, 120)
    texts = [
        *ODD_TEXTS, passage[:400], prose(5, 50) + passage[3:403], passage[100:] + prose(6, 30), prose(7, 80) + passage + passage[:450],
        passage[:399] + "!", "ab" * 300, prose(8, 10) + "ab" * 210,
    ]
    got = {r.doc_id: r for r in repeats.remove_repeats(documents(spark, texts)).collect()}
    for k, expected in enumerate(slow_removal(texts, 400), 1):
        row = got[k]
        assert (row.n_bytes, row.n_removed, row.n_spans, hashlib.sha256(row.kept).hexdigest()) == expected, k


def test_few_rows_with_long_arrays_are_not_broadcast(spark):
    texts = spark.range(10).selectExpr("id AS key", "'text' AS text")
    for length, broadcast in ((10, True), (5_000_000, False)):
        found = spark.range(4).selectExpr("id AS key", f"sequence(id, id + {length}) AS blocks")
        plan = repeats._with_texts(texts, found)._jdf.queryExecution().optimizedPlan().toString()
        assert ("strategy=broadcast" in plan) == broadcast


def test_anchors_far_into_a_long_text():
    start = (1 << 26) - 1000
    grams = np.arange(start + 5000, dtype=np.uint64)
    near_the_end = substrings.anchors(grams[start:], 128)
    assert (substrings.anchors(grams, 128)[start:] == start + near_the_end).all()


def test_benchmark_items_are_found_and_clean_documents_left(spark):
    items = [(1, prose(41, 30)), (2, prose(42, 60)), (3, "two words"), (4, None), (5, "")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    longer = prose(42, 60).split()
    texts = [
        *ODD_TEXTS, f"{prose(50, 90)} {prose(41, 30).upper()}. {prose(51, 20)}", " ".join([*longer[:2], "new", *longer[3:]]),
        " ".join(longer[:30]), "see two, words here",
    ]
    docs = documents(spark, texts)
    got = {(r.doc_id, r.item_id): r for r in decontamination.benchmark_matches(docs, benchmark, items_per_pass=2).collect()}
    assert set(got) == {(11, 1), (12, 2), (14, 3)}
    assert (got[11, 1].similarity, got[11, 1].first_word, got[11, 1].n_words) == (1.0, 90, 30)
    left = decontamination.remove_contaminated(docs, benchmark)
    assert left.columns == docs.columns and {r.doc_id for r in left.collect()} == {*range(1, 11), 13}


def test_documents_shorter_than_an_item_are_searched():
    item = [f"word{k}" for k in range(40)]
    index = decontamination.ItemIndex([(7, " ".join(item))], 5, 0.8)
    documents = [[word.encode() for word in part] for part in (item[:-1], item[2:-2], item[:20], item[:3], [])]
    assert list(index.search(documents)) == [(0, 7, 35 / 36, 0, 39), (1, 7, 32 / 36, 0, 36)]


def test_empty_tables(spark):
    docs = documents(spark, [])
    benchmark = spark.createDataFrame([], "item_id long, text string")
    assert simhash_dedup.near_duplicates(docs).count() == 0
    assert repeats.remove_repeats(docs).count() == 0
    assert decontamination.benchmark_matches(docs, benchmark).count() == 0
    assert decontamination.benchmark_matches(documents(spark, ODD_TEXTS), benchmark).count() == 0
