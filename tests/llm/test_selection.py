"""Toxicity, mixture and shards."""

from collections import defaultdict

import numpy as np
import pytest
from rows import ODD_TEXTS, documents, prose

from urnaflow.llm import mixture, sharding, toxicity

#: Made-up insults, in several inflected forms.
INSULTS = [f"{stem}{end}" for stem in ("grumblax", "snortvek") for end in ("", "s", "ish", "ling", "ed", "om")]


def labelled(n, first):
    texts, labels = [], []
    for k in range(n):
        words = prose(first + k, 60).split()
        toxic = k % 3 == 0
        if toxic:
            words[5 + k % 40], words[9 + k % 40] = INSULTS[k % 12], INSULTS[(k * 5 + 1) % 12]
        texts.append(" ".join(words))
        labels.append(int(toxic))
    return texts, labels


def test_toxicity_on_held_out_documents(spark):
    texts, labels = labelled(600, 100)
    docs = documents(spark, texts)
    table = spark.createDataFrame([(k + 1, y) for k, y in enumerate(labels[:450])], "doc_id long, toxic int")
    model = toxicity.train_toxicity(docs, table)
    scored = {r.doc_id: r._toxicity for r in toxicity.score_toxicity(docs, model, name="_toxicity").collect()}
    right = sum((scored[k + 1] >= 0.5) == bool(labels[k]) for k in range(450, 600))
    assert right >= 143
    odd = toxicity.score_toxicity(documents(spark, ODD_TEXTS), model)
    assert odd.count() == len(ODD_TEXTS) and all(0 <= r.toxicity < 0.5 for r in odd.collect())


def test_toxic_documents_whose_insults_are_each_rare():
    # The insults and the ordinary words are made up for this test; each insult stands in under 1% of the toxic documents.
    rng = np.random.default_rng(5)
    insults = ["".join(rng.choice(list("tarenolismdkupi"), 9)) for _ in range(700)]
    ordinary = ["".join(rng.choice(["ta", "re", "no", "li", "sen", "mo", "da", "ker", "u", "pi"], 3)) for _ in range(900)]

    def text(toxic):
        return " ".join([*rng.choice(ordinary, 50), *(rng.choice(insults, 4) if toxic else [])])

    model = toxicity.fit_model([(text(k % 3 == 0), int(k % 3 == 0)) for k in range(3600)])
    held_out = [toxicity.words_of(text(k % 3 == 0)) for k in range(300)]
    predicted = [score >= 0.5 for score in model.scores(toxicity.Gains(model.toxic, model.ordinary), held_out)]
    assert sum(predicted[::3]) >= 95
    assert sum(predicted) - sum(predicted[::3]) <= 4


def test_toxicity_of_the_table(spark, tables_dir):
    """Most held-out toxic documents are found, and ordinary ones stay so even if they are joined to very long texts."""
    tables = tables_dir.replace("sf0.01", "sf0.1")
    labels = spark.read.parquet(f"{tables}/labels.parquet")
    docs = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text")
    model = toxicity.train_toxicity(docs, labels, ~toxicity.held_out())
    rest = docs.join(labels, "doc_id").where(toxicity.held_out()).select("text", "toxic").collect()
    gains = toxicity.Gains(model.toxic, model.ordinary)
    scores = np.array(model.scores(gains, [toxicity.words_of(r.text) for r in rest]))
    toxic = np.array([r.toxic == 1 for r in rest])
    assert (scores[toxic] >= 0.5).mean() >= 0.9 and (scores[~toxic] >= 0.5).mean() <= 0.02
    clean = " ".join(r.text for r in rest if r.toxic == 0).split()
    long = [toxicity.words_of(" ".join(clean[at : at + 60_000])) for at in range(0, len(clean) - 60_000, 60_000)]
    assert len(long) >= 3 and max(model.scores(gains, long)) < 0.5


def test_toxicity_without_examples(spark):
    docs = documents(spark, ODD_TEXTS)
    none = toxicity.train_toxicity(docs, spark.createDataFrame([], "doc_id long, toxic int"))
    assert {r.toxicity for r in toxicity.score_toxicity(docs, none).collect()} == {0.0}


def slow_targets(sizes, weights, share):
    """Divide by weight, and again what sources can't give, until nothing is over."""
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[k % len(weights)] for k, s in enumerate(order)}
    free, left, target = set(order), share * sum(sizes.values()), {}
    while free:
        part = left / sum(weight[s] for s in free)
        full = {s for s in free if 2 * sizes[s] < part * weight[s]}
        if not full:
            return target | {s: part * weight[s] for s in free}
        target |= {s: 2.0 * sizes[s] for s in full}
        left -= sum(target[s] for s in full)
        free -= full
    return target


def test_mixture_meets_targets(spark):
    texts = [*ODD_TEXTS, *(prose(k, 5 + k % 90) for k in range(900))]
    docs = documents(spark, texts)
    rows = mixture.mix_sources(docs).collect()
    assert len(rows) == len(texts)
    sizes, taken, target = defaultdict(int), defaultdict(int), {}
    for r in rows:
        assert r.size == len((texts[r.doc_id - 1] or "").split()) and 0 <= r.copies <= 2 and r.taken == r.copies * r.size
        sizes[r.source] += r.size
        taken[r.source] += r.taken
        target[r.source] = r.target
    assert target == pytest.approx(slow_targets(sizes, (3, 1, 2), 1.5))
    longest = max(r.size for r in rows)
    assert all(abs(taken[s] - target[s]) <= longest for s in sizes)
    assert sorted(mixture.mix_sources(docs).collect()) == sorted(rows)
    repeated = mixture.repeat_documents(docs)
    assert repeated.columns == docs.columns and repeated.count() == sum(r.copies for r in rows)


def placed(spark, texts):
    """Shards of each text, after a check that four shards are even and their slots gapless."""
    slots, places = defaultdict(list), defaultdict(set)
    for r in sharding.assign_shards(documents(spark, texts), shards=4).collect():
        slots[r.shard].append(r.slot)
        places[texts[r.doc_id - 1] or ""].add(r.shard)
    assert {len(x) for x in slots.values()} <= {len(texts) // 4, -(-len(texts) // 4)}
    assert all(sorted(x) == list(range(len(x))) for x in slots.values())
    return places


def test_shards_keep_equal_texts_together(spark):
    texts = [*ODD_TEXTS, *(prose(k // 4, 30) for k in range(200)), *(["same"] * 40), *(prose(k, 33) for k in range(221))]
    assert all(len(x) == 1 for x in placed(spark, texts).values())


def test_a_group_larger_than_a_shard_is_spread(spark):
    places = placed(spark, [*ODD_TEXTS, *(["same"] * 150), *(prose(k, 33) for k in range(51))])
    assert len(places["same"]) > 1


def test_quotas_respect_room():
    granted = sharding.move_quotas({(0, 1): 10, (1, 0): 4, (2, 1): 5}, [0, 3, 0])
    assert granted == {(0, 1): 7, (1, 0): 4, (2, 1): 0}


def test_repeated_ids_and_empty_tables(spark):
    docs = documents(spark, ["a b", "c"])
    both = sharding.with_shards(docs.union(docs), shards=2)
    assert both.count() == 4 and both.groupBy("shard").count().select("count").distinct().count() == 1
    empty = documents(spark, [])
    assert sharding.with_shards(empty).count() == 0 and mixture.repeat_documents(empty).count() == 0
