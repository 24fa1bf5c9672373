"""Language of web pages, from their text and from what surrounds it.

A naive Bayes model of letter groups gives each language's likelihood for the
text. What the markup declares, the suffix of the address and the other pages of
the host are further evidence: grouped sums over all pages tell how often each
value goes with each language. A host's shares are smoothed towards those of its
suffix, and these towards those of all pages, so a host with few pages says little.
"""

from __future__ import annotations

import html as markup
import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from urnaflow.llm.staging import cut

#: Hash buckets of letter groups.
BUCKETS = 1 << 14

#: Letter groups that a text's likelihood counts for, at most: neighbouring groups aren't independent.
MOST_EVIDENCE = 60

#: Pages that the next wider group weighs as many as, when shares are smoothed.
SMOOTHING = 5.0

NO_TEXT = re.compile(r"<(script|style|nav)\b.*?</\1\s*>|<!--.*?-->|<[^>]*>", re.DOTALL | re.IGNORECASE)


def visible_text(page: str | None) -> str:
    """A page's text without tags, scripts, styles, menus and comments."""
    return markup.unescape(NO_TEXT.sub(" ", page or ""))


def letter_groups(text: str | None) -> np.ndarray:
    """Hash buckets of all groups of three characters, in lower case; digits and signs count as blanks."""
    letters = re.sub(r"[\W\d_]+", " ", (text or "").lower())
    codes = np.frombuffer(f" {letters} ".encode("utf-32-le", "replace"), np.uint32).astype(np.uint64)
    joined = (codes[:-2] * np.uint64(1 << 21) + codes[1:-1]) * np.uint64(1 << 21) + codes[2:]
    return (joined * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(50)).astype(np.int64)


@dataclass(frozen=True)
class LanguageModel:
    """Languages, and the logarithm of each bucket's share in each of them (rows)."""

    languages: tuple[str, ...]
    shares: np.ndarray

    def likelihoods(self, text: str | None) -> np.ndarray:
        """Logarithm of each language's likelihood, less the largest one."""
        groups = letter_groups(text)
        if len(groups) < 2:
            return np.zeros(len(self.languages))
        score = self.shares[:, groups].mean(axis=1) * min(len(groups), MOST_EVIDENCE)
        return score - score.max()


def train_languages(docs: DataFrame, per_language: int = 500, text_col: str = "text", lang_col: str = "lang", id_col: str = "doc_id") -> LanguageModel:
    """Fit a model on at most `per_language` documents of each language, those with the smallest hashes of their ids."""
    marked = docs.where(F.col(lang_col).isNotNull() & F.col(text_col).isNotNull() & F.col(id_col).isNotNull())
    languages = sorted(row[0] for row in marked.select(lang_col).distinct().collect())
    ids = [marked.where(F.col(lang_col) == x).select(id_col).orderBy(F.xxhash64(id_col)).limit(per_language) for x in languages]
    if not languages:
        return LanguageModel(("und",), np.zeros((1, BUCKETS)))
    chosen = marked.join(F.broadcast(reduce(DataFrame.union, ids)), id_col, "left_semi").select(lang_col, text_col)
    counts = np.full((len(languages), BUCKETS), 0.1)
    for language, text in chosen.toLocalIterator():
        np.add.at(counts[languages.index(language)], letter_groups(text), 1)
    return LanguageModel(tuple(languages), np.log(counts / counts.sum(axis=1, keepdims=True)))


def _shares(rows: DataFrame, by: list[str], n: int, name: str) -> DataFrame:
    """Sum over each group of every language's chance."""
    return rows.groupBy(*by).agg(F.array(*[F.sum(F.col("chance")[k]) for k in range(n)]).alias(name))


def identify_languages(pages: DataFrame, model: LanguageModel) -> DataFrame:
    """The likeliest language of every page: `page_id`, `lang`, `probability`, `text_lang`, `declared` and `host`.

    `pages` has `page_id`, `url` and `html`. A page without text goes by the other
    evidence, one without any by the share of each language. A page's own text
    isn't counted among those of its host. Ties go to the first language by name.
    """
    n = len(model.languages)
    rows = pages.select(
        "page_id",
        F.lower(F.regexp_extract(F.coalesce("url", F.lit("")), r"^[A-Za-z]+://(?:[^/@]*@)?([^/:?#]+)", 1)).alias("host"),
        F.lower(F.regexp_extract(F.coalesce("html", F.lit("")), r"(?i)<html[^>]*\blang\s*=\s*[\"']?([a-z]+)", 1)).alias("declared"),
        F.coalesce("html", F.lit("")).alias("html"),
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [model.likelihoods(visible_text(page.as_py())) for page in batch.column(3)]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:3], pa.array(found, pa.list_(pa.float64()))], ["page_id", "host", "declared", "fit"]
            )

    id_type = rows.schema["page_id"].dataType.simpleString()
    fits = rows.mapInArrow(run, f"page_id {id_type}, host string, declared string, fit array<double>")
    odds = F.transform("fit", F.exp)
    total = F.aggregate(odds, F.lit(0.0), lambda a, b: a + b)
    read = cut(fits.withColumn("chance", F.transform(odds, lambda x: x / total)).withColumn("suffix", F.regexp_extract("host", r"([^.]+)$", 1)))
    every, by_suffix = _shares(read, [], n, "all_pages"), _shares(read, ["suffix"], n, "of_suffix")
    by_host, by_declared = _shares(read, ["host"], n, "of_host"), _shares(read, ["declared"], n, "of_declared")
    first = every.first()
    everywhere = np.array([x or 0.0 for x in (first[0] if first else [0.0] * n)]) + 1
    general = (everywhere / everywhere.sum()).tolist()

    def smoothed(counts: str, towards: list, own: bool) -> list:
        less = [F.col("chance")[k] if own else F.lit(0.0) for k in range(n)]
        sums = [F.greatest(F.col(counts)[k] - less[k], F.lit(0.0)) for k in range(n)]
        size = reduce(lambda a, b: a + b, sums)
        return [(sums[k] + SMOOTHING * towards[k]) / (size + SMOOTHING) for k in range(n)]

    joined = read.join(by_suffix, "suffix").join(by_host, "host").join(by_declared, "declared")
    prior = smoothed("of_host", smoothed("of_suffix", [F.lit(x) for x in general], False), True)
    says = smoothed("of_declared", [F.lit(x) for x in general], True)
    score = [F.col("fit")[k] + F.log(prior[k]) + F.log(says[k] / F.lit(general[k])) for k in range(n)]
    scored = joined.withColumn("score", F.array(*score)).withColumn("best", F.array_max("score"))
    names = F.array(*map(F.lit, model.languages))
    sure = 1 / F.aggregate("score", F.lit(0.0), lambda a, x: a + F.exp(x - F.col("best")))
    at = lambda column, value: F.element_at(names, F.array_position(column, value).cast("int"))
    return scored.select(
        "page_id", at(F.col("score"), F.col("best")).alias("lang"), sure.alias("probability"),
        at(F.col("fit"), F.array_max("fit")).alias("text_lang"), F.nullif("declared", F.lit("")).alias("declared"),
        F.nullif("host", F.lit("")).alias("host"),
    )


def page_languages(spark, tables: str) -> DataFrame:
    """The language of every page; texts are judged by what the documents' languages look like."""
    model = train_languages(spark.read.parquet(f"{tables}/documents.parquet"))
    return identify_languages(spark.read.parquet(f"{tables}/pages.parquet"), model)
