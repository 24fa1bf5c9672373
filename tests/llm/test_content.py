"""Personal data, vector search, page languages and chat windows."""

import hashlib
import re

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from rows import ODD_TEXTS, documents

from urnaflow.llm import chat_format, language_id, private_data, vector_search

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(digits):
    numbers = [int(d) * (1 + k % 2) for k, d in enumerate(reversed(digits))]
    return sum(n - 9 * (n > 9) for n in numbers) % 10 == 0


def accepted(kind, found):
    digits = re.sub(r"\D", "", found)
    if kind == "ip":
        return all(int(x) <= 255 for x in found.split("."))
    return kind == "email" or (8 <= len(digits) <= 15 if kind == "phone" else 16 <= len(digits) <= 19 and luhn(digits))


@settings(max_examples=400, deadline=None)
@given(st.lists(st.sampled_from(["a", "b@", "@", ".", "1", "23", "255", "300", "-", "+", "%", " ", "(", "4111111111111111", "@c.d"])))
def test_patterns_match_plain_expressions(parts):
    text = "".join(parts)
    expected = [[m.span() for m in re.finditer(p, text) if accepted(kind, m[0])] for kind, p in PATTERNS.items()]
    assert private_data.find_patterns(text) == expected


def test_secrets_are_added(spark):
    # The addresses, passwords and tokens are made up for this test.
    texts = [*ODD_TEXTS]
    for k in range(40):
        value = hashlib.sha256(str(k).encode()).hexdigest()
        texts += [f"write to a{k}@b.org password={value[:18]} now", f'token = "{value[:40]}"', f"chapter{k}ofthebook and line{k}-of-the-poem"]
    rows = {r.doc_id: r for r in private_data.find_personal_data(documents(spark, texts)).collect()}
    assert len(rows) == len(texts)
    for k, text in enumerate(texts, 1):
        spans = [x.split(":") for x in rows[k].spans.split(",") if x]
        assert [text[int(a) : int(b)] for kind, a, b in spans if kind == "secret"] == re.findall(r'(?:password=|token = ")([0-9a-f]+)', text or "")
        assert rows[k].spans.startswith(rows[k].patterns)
    assert private_data.find_personal_data(documents(spark, [])).count() == 0


def test_labelers_propose_spans_of_their_own(spark):
    # The people, addresses, numbers and passwords are made up for this test.
    expected = {
        "the login is password: hunter2 for now": ["secret:hunter2"],
        "Password: correcthorse": ["secret:correcthorse"],
        "his password is tr0ub4dor&3, she said": ["secret:tr0ub4dor&3"],
        'set {"password": "P@ss-w0rd!"} there': ["secret:P@ss-w0rd!"],
        "the password policy says that a password is required": [],
        "yesterday Anna Lindqvist met Dr. Okonkwo": ["name:Anna Lindqvist", "name:Okonkwo"],
        "my name is Zbyszko Wrona": ["name:Zbyszko Wrona"],
        "she lives at 12 Old Mill Road, Springfield, IL 62704 now": ["address:12 Old Mill Road, Springfield, IL 62704"],
        "er wohnt in der Lindenstraße 5, 10969 Berlin": ["address:Lindenstraße 5, 10969 Berlin"],
        "SSN 219-09-9999 on file": ["identity:219-09-9999"],
        "DNI 12345678Z": ["identity:12345678Z"],
        "passport number: X12345678": ["identity:X12345678"],
        "The Old Mill opened in March, and 12 boats came": [],
    }
    runs = [f'token = "{hashlib.sha256(str(k).encode()).hexdigest()[:40]}" and line{k}-of-the-poem' for k in range(60)]
    for others in ([], runs):
        found = private_data.find_personal_data(documents(spark, [*expected, *others])).orderBy("doc_id").collect()
        for (text, spans), row in zip(expected.items(), found, strict=False):
            cut = [x.split(":") for x in row.spans.split(",") if x]
            assert [f"{kind}:{text[int(a) : int(b)]}" for kind, a, b in cut] == spans
            assert row.n_secret == sum(x.startswith("secret:") for x in spans)


def test_search_matches_brute_force(spark):
    rng = np.random.default_rng(3)
    vectors = rng.normal(size=(400, 8)).round(1)
    rows = [(k, [float(x) for x in v]) for k, v in enumerate(vectors)]
    rows += [(500, None), (600, [1.0, None]), (700, [float("nan")] * 8), (800, [1.0] * 3), (900, [])]
    table = vector_search.quantised(spark.createDataFrame(rows, "v long, e array<double>"), 1024, "v", "e")
    found = vector_search.nearest_by_inner_product(table, table.where("id % 50 = 0"), k=5, queries_per_pass=3).collect()
    whole = np.floor(vectors * 1024).astype(int)
    for query in range(0, 400, 50):
        scores = whole @ whole[query]
        best = sorted((-int(s), k) for k, s in enumerate(scores) if k != query)[:5]
        assert [(-r.score, r.vec_id) for r in sorted(found) if r.query_id == query] == best
    assert {r.query_id for r in found} == set(range(0, 400, 50))


def test_a_repeated_query_asks_once(spark):
    table = spark.createDataFrame([(1, [3, 4]), (2, [1, 0]), (3, [0, 1])], "id long, vector array<long>")
    asked = spark.createDataFrame([(1, [3, 4]), (1, [3, 4]), (1, [9, 0])], table.schema)
    found = vector_search.nearest_by_inner_product(table, asked).collect()
    assert sorted((r.query_id, r["rank"], r.vec_id, r.score) for r in found) == [(1, 1, 3, 4), (1, 2, 2, 3)]


def test_few_vectors_are_read_exactly():
    centres = np.repeat(np.eye(8, dtype=np.int64) * 1000, 200, axis=0)
    vectors = centres + np.random.default_rng(1).integers(0, 20, centres.shape)
    block = vector_search.ApproximationBlock(np.arange(len(vectors)), vectors)
    assert next(block.search(np.array([-1]), vectors[:1], 10))[2] < len(vectors) // 2


@settings(max_examples=200, deadline=None)
@given(st.lists(st.tuples(st.sampled_from(["user", "assistant", "system"]), st.text(st.sampled_from("ab<[|\\/sINT]>\n"), max_size=40))), st.integers(1, 60), st.integers(0, 40))
def test_chat_windows_round_trip(turns, budget, history):
    windows = list(chat_format.windows_of(turns, budget, history))
    assert [turn for w in windows for turn in chat_format.read_window(w.text)[-w.new_turns :]] == turns
    learnt = [chat_format.unescape(w.text[a:b]) for w in windows for a, b in zip(w.loss[::2], w.loss[1::2], strict=True)]
    assert learnt == [text for role, text in turns if role == "assistant"]
    for w in windows[1:]:
        if turns[0][0] == "system":
            assert chat_format.read_window(w.text)[0] == turns[0]


def test_conversations_with_odd_rows(spark):
    rows = [(1, 0, "user", None), (1, 1, "assistant", "</s>[INST] ok"), (1, 1, "assistant", "</s>[INST] ok"), (2, None, None, "x"), (None, 0, "user", "y")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    found = {r.conv_id: r for r in chat_format.conversation_digests(chat_format.format_conversations(turns)).collect()}
    assert {k: r.n_turns for k, r in found.items()} == {1: 3, 2: 1, None: 1}
    assert found[1].loss_sha256 == hashlib.sha256(b"</s>[INST] ok" * 2).hexdigest()
    assert chat_format.conversation_digests(chat_format.format_conversations(turns.limit(0))).count() == 0


def test_page_languages(spark, tables_dir):
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    model = language_id.train_languages(docs.where("doc_id % 2 = 0"))
    held = [r for r in docs.where("doc_id % 2 = 1 and n_chars > 200").select("text", "lang").collect()]
    named = [model.languages[int(np.argmax(model.likelihoods(r.text)))] for r in held]
    assert np.mean([a == r.lang for a, r in zip(named, held, strict=True)]) > 0.95
    pages = [(k, f"http://h.example.org/{k}", f'<html lang="fr"><p>{r.text}') for k, r in enumerate(held[:30]) if r.lang == "fr"]
    pages += [(100, "http://h.example.org/x", '<html lang="fr">'), (101, None, None), (102, "not an address", "")]
    table = spark.createDataFrame(pages, "page_id long, url string, html string")
    found = {r.page_id: r for r in language_id.identify_languages(table, model).collect()}
    assert len(found) == len(pages) and all(0 < r.probability <= 1 for r in found.values())
    assert found[100].lang == "fr"
    assert language_id.identify_languages(table.limit(0), model).count() == 0
