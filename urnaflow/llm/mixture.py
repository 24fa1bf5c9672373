"""Mixing sources to target weights, by pivotal rounding of copy counts.

A source that should give 1.3 times its words takes every document once and has
0.3 of a copy of each to place. Pivotal rounding places these fractions in
pairs: words move at random from one document of the pair to the other until one
of them has a whole copy or none, and what is left of the other meets the next
document. The expected copies of every document stay as they were, and the words
taken stay equal, but for the last document that is left of a source.

Documents are paired within small hash buckets; what is left of each bucket goes
on to the next level of a tree, until one document remains for each source.
Everything runs as DataFrame functions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from urnaflow.llm.staging import cut

#: Documents that one bucket pairs, about.
BUCKET_ROWS = 64

#: What is known of a document whose copies aren't settled: `p` is the fraction of a copy.
OPEN = "struct<size:long,id:string,p:double>"


def word_count(text: Column) -> Column:
    """Number of words between ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text.cast("string"), F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, most_copies: float) -> DataFrame:
    """Target size of each source; `sizes` has `source`, `source_size` and more.

    Sources in order, null last, get the `weights` in turn. They divide `share`
    of all sizes by weight; no source gives more than `most_copies` times its
    own size, and what it can't give goes to the others by weight. The sources
    that reach their limit are those with the smallest limits for their weight,
    so running sums in that order find them.
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())
    turn = (F.row_number().over(order) - 1) % len(weights)
    limited = (
        sizes.withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (turn + 1).cast("int")))
        .withColumn("limit", F.col("source_size") * F.lit(float(most_copies)))
    )
    by_limit = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    before, onward = by_limit.rowsBetween(Window.unboundedPreceding, -1), by_limit.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy()
    left = F.sum("source_size").over(everything) * F.lit(float(share)) - F.coalesce(F.sum("limit").over(before), F.lit(0.0))
    per_weight = limited.withColumn("per_weight", left / F.sum("weight").over(onward))
    free = F.when(F.col("limit") > F.col("per_weight") * F.col("weight"), F.col("per_weight"))
    level = F.first(free, ignorenulls=True).over(by_limit.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    return per_weight.withColumn("target", F.least("limit", F.coalesce(level * F.col("weight"), F.col("limit")))).drop(
        "weight", "limit", "per_weight"
    )


def _chance(seed: int, *ids: Column) -> Column:
    """A number from 0 to 1 that follows from the ids alone."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), *ids), 11) / F.lit(float(1 << 53))


def _open(size: Column, id_: Column, p: Column) -> Column:
    return F.struct(size.alias("size"), id_.alias("id"), p.alias("p")).cast(OPEN)


def _settled(size: Column, id_: Column, extra: int) -> Column:
    return F.array(F.struct(size.alias("size"), id_.alias("id"), F.lit(extra).alias("extra")))


def _pair(seed: int):
    """Settle one of two documents, the one left so far and the next, and keep the other."""

    def step(state: Column, new: Column) -> Column:
        old, done = state["left"], state["done"]
        # Words that would fill the old document and empty the new one, or the other way round.
        to_old = F.least((1 - old["p"]) * old["size"], new["p"] * new["size"])
        to_new = F.least(old["p"] * old["size"], (1 - new["p"]) * new["size"])
        fill_old = _chance(seed, old["id"], new["id"]) * (to_old + to_new) < to_new
        old_p = F.when(fill_old, old["p"] + to_old / old["size"]).otherwise(old["p"] - to_new / old["size"])
        new_p = F.when(fill_old, new["p"] - to_old / new["size"]).otherwise(new["p"] + to_new / new["size"])
        old_is_done = F.when(fill_old, (1 - old["p"]) * old["size"] <= new["p"] * new["size"]).otherwise(
            old["p"] * old["size"] <= (1 - new["p"]) * new["size"]
        )
        keep = lambda p: F.greatest(F.lit(0.0), F.least(F.lit(1.0), p))
        one = lambda filled: F.when(filled, F.lit(1)).otherwise(F.lit(0))
        size, id_ = (F.when(old_is_done, old[name]).otherwise(new[name]) for name in ("size", "id"))
        whole = F.when(old_is_done, one(fill_old)).otherwise(one(~fill_old))
        left = F.when(old_is_done, _open(new["size"], new["id"], keep(new_p))).otherwise(_open(old["size"], old["id"], keep(old_p)))
        settled = F.array(F.struct(size.alias("size"), id_.alias("id"), whole.alias("extra")))
        return F.struct(left.alias("left"), F.concat(done, settled).alias("done"))

    return step


def round_copies(fractions: DataFrame, rows: int, seed: int) -> DataFrame:
    """Settle fractional copies: `extra` is 1 or 0 for each row of `fractions`.

    `fractions` has `source`, `size` over 0, `id` and `p`; `rows` is how many it
    has of one source, at most. Returns `source`, `size`, `id` and `extra`.
    """
    done = None
    level = 0
    while True:
        buckets = -(-rows // BUCKET_ROWS)
        bucket = F.pmod(F.xxhash64(F.lit(seed + level), "id"), F.lit(max(1, buckets)))
        grouped = fractions.groupBy("source", bucket.alias("bucket")).agg(
            F.sort_array(F.collect_list(_open(F.col("size"), F.col("id"), F.col("p"))), asc=False).alias("open")
        )
        start = F.struct(
            F.element_at("open", 1).alias("left"), F.array().cast("array<struct<size:long,id:string,extra:int>>").alias("done")
        )
        paired = F.aggregate(F.slice("open", 2, F.greatest(F.size("open") - 1, F.lit(0))), start, _pair(seed + level))
        folded = cut(grouped.select("source", paired.alias("state")).select("source", "state.*"))
        settled = folded.select("source", F.explode("done").alias("row")).select("source", "row.*")
        done = settled if done is None else done.union(settled)
        fractions = folded.select("source", "left.*")
        if buckets <= 1:
            last = (_chance(seed - 1, F.col("id")) < F.col("p")).cast("int")
            return done.union(fractions.select("source", "size", "id", last.alias("extra")))
        rows, level = buckets, level + 1


def mix_sources(
    docs: DataFrame, weights: Sequence[float] = (3, 1, 2), share: float = 1.5, most_copies: int = 2, seed: int = 11,
    id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
) -> DataFrame:
    """How often the mix takes each document, so that every source comes near its target.

    Returns one row per row of `docs`: `id_col`, `source`, `size` in words,
    `source_size`, `target`, `copies` and `taken` (`size` times `copies`). Rows
    without source form a source of their own. Documents without words count 0
    and are taken once. Of repeated ids, each row is placed by itself. Reruns
    agree, as chance comes from hashes of the ids.
    """
    measured = cut(
        docs.select(
            docs[id_col].alias("id"), docs[source_col].cast("string").alias("source"), word_count(docs[text_col]).alias("size")
        )
    )
    sizes = measured.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("rows"))
    targets = cut(source_targets(sizes, weights, share, most_copies))
    most = targets.agg(F.max("rows")).first()[0] or 0
    rates = targets.withColumn("rate", F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(1.0))
    rates = rates.select(F.col("source").alias("of"), "source_size", "target", "rate", F.floor("rate").cast("int").alias("base"))
    placed = measured.withColumn("id", F.col("id").cast("string")).join(rates, F.col("source").eqNullSafe(F.col("of")))
    fraction = F.col("rate") - F.col("base")
    is_open = (F.col("size") > 0) & (fraction > 1e-9)
    fractions = placed.where(is_open).select("source", "size", "id", fraction.alias("p"))
    whole = placed.where(~is_open).select(
        "source", "size", "id", F.when(F.col("size") == 0, 1 - F.col("base")).otherwise(0).alias("extra")
    )
    chosen = round_copies(fractions, most, seed).union(whole).join(rates, F.col("source").eqNullSafe(F.col("of")))
    copies = (F.col("base") + F.col("extra")).cast("long")
    return chosen.select(
        F.col("id").cast(docs.schema[id_col].dataType).alias(id_col), "source", "size", "source_size", "target",
        copies.alias("copies"), (F.col("size") * copies).alias("taken"),
    )


def repeat_documents(docs: DataFrame, id_col: str = "doc_id", **options) -> DataFrame:
    """`docs` as the mix takes them: each row as often as it has copies."""
    mixed = mix_sources(docs, id_col=id_col, **options)
    taken = mixed.groupBy(F.col(id_col).alias("of")).agg(F.max("copies").cast("int").alias("copies")).where("copies > 0")
    whole = docs.select(docs[id_col].alias("id"), F.struct(*docs.columns).alias("doc"))
    copies = whole.join(taken, F.col("id").eqNullSafe(F.col("of"))).select("doc", F.explode(F.array_repeat(F.lit(0), F.col("copies"))))
    return copies.select("doc.*")


def source_mixture(spark, tables: str) -> DataFrame:
    """The words that a mix of all documents takes of each: sources weigh 3, 1, 2 in turn and give 150% of all words."""
    mixed = mix_sources(spark.read.parquet(f"{tables}/documents.parquet"))
    return mixed.select("doc_id", "size", "source_size", "target", "taken", "source", "copies")
