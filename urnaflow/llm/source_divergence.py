"""How the wording of each source differs from that of the other sources and of its language.

Terms are counted per language and source (see `term_counts`). Smoothed term
shares, in billionths, are compared by a chi-square distance in whole numbers, so
a result never depends on the order in which tasks add up.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from urnaflow.llm.staging import cut
from urnaflow.llm.term_counts import terms_by_group

#: Shares are whole multiples of one over this.
SHARES = 1_000_000_000

#: Occurrences that every kept term is given beyond those counted.
PRIOR = 2

#: Shares of one block of terms that a task compares at a time.
BLOCK_SHARES = 1 << 20


def _share(count: Column, total: Column, terms: Column) -> Column:
    """1 + floor(SHARES * (count + PRIOR) / (total + PRIOR * terms)), without overflow."""
    top = (count + PRIOR).cast("decimal(19,0)") * F.lit(SHARES).cast("decimal(10,0)")
    return F.call_function("div", top, (total + PRIOR * terms).cast("decimal(19,0)")) + 1


def _distance(p: Column, q: Column) -> Column:
    return F.call_function("div", (p - q) * (p - q), p + q)


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, np.ndarray, np.ndarray, np.ndarray]]:
    """Language, number of the term, number of the source and share, for blocks of terms of one language."""
    for batch in batches:
        for lang in batch.column(0).unique().to_pylist():
            rows = batch.filter(pa.compute.equal(batch.column(0), lang))
            step = max(1, BLOCK_SHARES // max(1, pa.compute.max(pa.compute.list_value_length(rows.column(1))).as_py()))
            for at in range(0, rows.num_rows, step):
                found = rows.column(1).slice(at, step)
                sizes = pa.compute.list_value_length(found).to_numpy(zero_copy_only=False)
                flat = found.flatten()
                numbers, shares = (flat.field(k).to_numpy(zero_copy_only=False) for k in range(2))
                yield lang, np.repeat(np.arange(len(sizes)), sizes), numbers, shares


def _summed_distances(sources: dict[str, tuple[list[str], list[int]]]):
    """A task that sums the distances of the terms it gets, for each pair of sources.

    `sources` has the names of a language's sources, and the share of a term that a source lacks.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for lang, terms, numbers, found in _blocks(batches):
            lacking = np.array(sources[lang][1], np.int64)
            total = sums.setdefault(lang, np.zeros((len(lacking), len(lacking)), np.int64))
            step = max(1, BLOCK_SHARES // len(lacking))
            for at in range(0, int(terms[-1]) + 1, step):
                here = (terms >= at) & (terms < at + step)
                shares = np.repeat(lacking[:, None], min(step, int(terms[-1]) + 1 - at), axis=1)
                shares[numbers[here], terms[here] - at] = found[here]
                for k in range(len(shares) - 1):
                    apart = shares[k] - shares[k + 1 :]
                    total[k, k + 1 :] += (apart * apart // (shares[k] + shares[k + 1 :])).sum(axis=1)
        for lang, total in sums.items():
            names = sources[lang][0]
            for k, row in enumerate(total + total.T):
                columns = [pa.array([lang] * len(names)), pa.array([names[k]] * len(names)), pa.array(names), pa.array(row)]
                yield pa.RecordBatch.from_arrays(columns, ["lang", "source", "item", "value"])

    return run


def compare_sources(
    docs: DataFrame, lang_col: str = "lang", source_col: str = "source", text_col: str = "text", min_docs: int = 10, top: int = 10
) -> DataFrame:
    """Compare the sources of each language by the shares of the terms that at least `min_docs` rows of the language have.

    Returns `lang`, `source`, `part`, `item`, `value` and `rank` (from 1, by falling `value`, then `item`):

    * part `pair`: `item` is each other source of the language, `value` their distance over all kept terms
      (0 if no term is kept);
    * part `term`: `item` is one of the `top` terms that the source uses more than its language does, by distance.

    Null text, language and source count as ''. Repeated rows count each time. The result has a row for
    every pair of sources of a language, so sources should be sites or collections, not single pages.
    """
    counts = terms_by_group(docs, lang_col, source_col, text_col)
    of_term = Window.partitionBy("lang", "term")
    kept = cut(
        counts.withColumns({
            "in_docs": F.sum("docs").over(of_term), "all_n": F.sum("n").over(of_term),
            "once": (F.min("source").over(of_term) == F.col("source")).cast("long"),
        }).where(F.col("in_docs") >= min_docs)
    )
    groups = docs.select(*[F.coalesce(docs[c].cast("string"), F.lit("")).alias(a) for c, a in ((lang_col, "lang"), (source_col, "source"))])
    groups = groups.distinct().join(kept.groupBy("lang", "source").agg(F.sum("n").alias("total")), ["lang", "source"], "left").fillna(0)
    by_lang = kept.groupBy("lang").agg(F.sum("once").alias("terms"), F.sum("n").alias("all_total"))
    of_lang = Window.partitionBy("lang").orderBy("source")
    groups = cut(groups.join(by_lang, "lang", "left").fillna(0).withColumn("number", F.row_number().over(of_lang) - 1))

    shares = kept.join(groups, ["lang", "source"]).select(
        "lang", "source", "number", "term", _share(F.col("n"), F.col("total"), F.col("terms")).alias("p"),
        _share(F.col("all_n"), F.col("all_total"), F.col("terms")).alias("q"),
    )
    sources: dict[str, tuple[list[str], list[int]]] = {}
    for row in groups.where("terms > 0").orderBy("lang", "number").collect():
        names, lacking = sources.setdefault(row.lang, ([], []))
        names.append(row.source)
        lacking.append(1 + SHARES * PRIOR // (row.total + PRIOR * row.terms))
    by_term = shares.groupBy("lang", "term").agg(F.collect_list(F.struct("number", "p")).alias("found")).select("lang", "found")
    apart = by_term.mapInArrow(_summed_distances(sources), "lang string, source string, item string, value long")
    others = groups.groupBy("lang").agg(F.collect_set("source").alias("items"))
    none = groups.join(others, "lang").select("lang", "source", F.explode("items").alias("item"), F.lit(0).cast("long").alias("value"))
    pairs = apart.union(none).where("source <> item").groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))
    terms = shares.where("p > q").select("lang", "source", F.col("term").alias("item"), _distance(F.col("p"), F.col("q")).alias("value"))

    best = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))
    found = pairs.withColumn("part", F.lit("pair")).withColumn("rank", best).unionByName(
        terms.withColumn("part", F.lit("term")).withColumn("rank", best).where(F.col("rank") <= top)
    )
    return found.select("lang", "source", "part", "item", "value", "rank")


def divergence_of_sources(spark: SparkSession, tables: str) -> DataFrame:
    """Distances between the sources of all documents, and the terms that set each source apart."""
    return compare_sources(spark.read.parquet(f"{tables}/documents.parquet"))
