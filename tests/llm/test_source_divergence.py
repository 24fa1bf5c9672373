"""Term counts and distances between sources against a slow version, on odd rows and on a whole table."""

import re
from collections import Counter, defaultdict

import numpy as np
from rows import prose

from urnaflow.llm import source_divergence, term_counts

TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = {k: k + 32 for k in range(65, 91)}


def slow_comparison(rows, min_docs=10, top=10):
    rows = [tuple(x or "" for x in row) for row in rows]
    counts, docs, found = defaultdict(Counter), defaultdict(Counter), []
    for lang, source, text in rows:
        terms = [t.translate(LOWER) for t in TERM.findall(text)]
        counts[lang, source].update(terms)
        docs[lang].update(set(terms))
    for lang in {row[0] for row in rows}:
        kept = [t for t, n in docs[lang].items() if n >= min_docs]

        def shares(count, kept=kept):
            total = sum(count[t] for t in kept) + 2 * len(kept)
            return {t: 1 + 10**9 * (count[t] + 2) // total for t in kept}

        sources = {source: shares(count) for (of, source), count in counts.items() if of == lang}
        whole = shares(sum((count for (of, _), count in counts.items() if of == lang), Counter()))
        for source, p in sources.items():
            apart = {other: sum((p[t] - q[t]) ** 2 // (p[t] + q[t]) for t in kept) for other, q in sources.items() if other != source}
            more = {t: (p[t] - whole[t]) ** 2 // (p[t] + whole[t]) for t in kept if counts[lang, source][t] and p[t] > whole[t]}
            for part, values, last in (("pair", apart, None), ("term", more, top)):
                order = sorted(values.items(), key=lambda x: (-x[1], x[0].encode()))[:last]
                found += [(lang, source, part, item, value, rank) for rank, (item, value) in enumerate(order, 1)]
    return found


def test_radix_order_is_stable():
    words = np.random.default_rng(3).integers(0, 50, 4000, np.uint64) << np.uint64(40) | np.uint64(7)
    assert (term_counts.radix_order(words) == np.argsort(words, kind="stable")).all()


def test_odd_rows_match_a_slow_version(spark, monkeypatch):
    monkeypatch.setattr(source_divergence, "BLOCK_SHARES", 7)
    long_terms = f"{'q' * 16} {'q' * 17} {'q' * 16}é {'Z' * 300} {'é' * 9} abcdefgh abcdefghi [a]b`c{{d}}e@f"
    rows = [("en", f"s{k % 3}", prose(k, 30 + k) + (long_terms if k % 2 else "")) for k in range(60)]
    rows += [("en", "s1", "Ab"), ("en", "s1", "aB"), ("en", "empty", None), (None, None, "ab cd"), (None, "x", ""), ("de", "only", "x y")]
    rows += [("fr", s, "œuf " * 3 + long_terms) for s in "aab" * 5]
    docs = spark.createDataFrame([(*r, "x", 1) for r in rows], "lang string, source string, text string, term string, n int")
    got = [tuple(r) for r in source_divergence.compare_sources(docs).collect()]
    assert sorted(got) == sorted(slow_comparison(rows))


def test_whole_table_matches_a_slow_version(spark, tables_dir):
    rows = [tuple(r) for r in spark.read.parquet(f"{tables_dir}/documents.parquet").select("lang", "source", "text").collect()]
    got = [tuple(r) for r in source_divergence.divergence_of_sources(spark, tables_dir).collect()]
    assert sorted(got) == sorted(slow_comparison(rows))


def test_no_rows(spark):
    assert source_divergence.compare_sources(spark.createDataFrame([], "lang string, source string, text string")).count() == 0
