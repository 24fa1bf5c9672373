"""Toxicity scores by compression distance.

Two zstandard dictionaries are trained. The ordinary one holds ordinary text; the
toxic one continues it with the wording of toxic documents, so that ordinary text
comes out alike with both. Every different word of a document is a window that is
compressed with both, and windows that the toxic dictionary shortens by at least a
threshold are counted. A document's score compares two explanations of that count:
chance, in proportion to the document's length, or further toxic windows besides.
All settings are calibrated on labelled documents that the dictionaries have not seen.
"""

from __future__ import annotations

import math
import zlib
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Characters that are cut off the ends of words.
PUNCTUATION = ".,;:!?\"'()[]{}<>*#$%&"

#: Stands before each window, in training too: very short inputs would otherwise be stored as they are.
FRAME = "== window of text to weigh == "

#: Bytes of ordinary and, at most, of toxic wording in the dictionaries.
ORDINARY_BYTES, TOXIC_BYTES = 110_000, 65_536

#: Toxic documents that must share a word for it to count as toxic wording, and thresholds in bytes, that are tried.
EVIDENCE, THRESHOLDS = (2, 4, 8, 16), range(4, 13)

#: Toxic windows beyond those by chance that are told apart, at most.
MOST_FURTHER = 60

#: Odd factors of the hashes whose minima tell near copies among the examples.
SKETCH_FACTORS = tuple(np.uint32(x) for x in (1, 0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D))

#: Words whose gains a task remembers, at most, before it starts anew.
REMEMBERED_WORDS = 500_000


def words_of(text: str | None) -> set[str]:
    """The different words of a text, in lower case, without punctuation at their ends."""
    return {word for part in set((text or "").lower().split()) if (word := part.strip(PUNCTUATION))}


def spelled(word: str) -> str:
    """The word forwards, backwards and from its middle: long enough for a match to save more than it costs."""
    half = len(word) // 2
    return f"{word}{word[::-1]}{word[half:]}{word[:half][::-1]}"


def _compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    data = zstandard.ZstdCompressionDict(dictionary)
    log = max(14, (len(dictionary) - 1).bit_length())
    settings = zstandard.ZstdCompressionParameters(
        strategy=zstandard.STRATEGY_BTOPT, window_log=log, chain_log=log, hash_log=log, search_log=3, min_match=3,
        target_length=32, format=zstandard.FORMAT_ZSTD1_MAGICLESS, write_content_size=False, write_dict_id=False,
    )
    data.precompute_compress(compression_params=settings)
    return zstandard.ZstdCompressor(dict_data=data, compression_params=settings)


class Gains:
    """By how many bytes the toxic dictionary compresses words better than the ordinary one."""

    def __init__(self, toxic: bytes, ordinary: bytes):
        self.compressors = _compressor(toxic), _compressor(ordinary)
        self.known: dict[str, int] = {}

    def learn(self, words: Iterable[str]) -> None:
        """Compress the words that aren't known yet."""
        new = [word for word in words if word not in self.known]
        if not new:
            return
        if len(self.known) > REMEMBERED_WORDS:
            self.known.clear()
            new = list(words)
        windows = [f"{FRAME}{spelled(word)} ".encode("utf-8", "replace") for word in new]
        sizes = np.array([len(window) for window in windows], np.uint64)
        segments = np.stack([np.cumsum(sizes) - sizes, sizes], axis=1)
        buffer = zstandard.BufferWithSegments(b"".join(windows), segments.tobytes())
        toxic, ordinary = (list(map(len, x.multi_compress_to_buffer(buffer, threads=1))) for x in self.compressors)
        self.known.update(zip(new, (b - a for a, b in zip(toxic, ordinary, strict=True)), strict=True))

    def windows_over(self, documents: list[set[str]], threshold: int) -> np.ndarray:
        """For each set of words, how many gain at least `threshold` bytes."""
        self.learn(set().union(*documents))
        over = {word for word in set().union(*documents) if self.known[word] >= threshold}
        return np.array([len(words & over) for words in documents], np.int64)


@dataclass(frozen=True)
class ToxicityModel:
    """Two dictionaries, the threshold in bytes, and what is known of windows over it.

    `chance`: their share of an ordinary document's words; `further`: how many more a
    toxic document has in the mean; `share`: how many of the examples are toxic.
    """

    toxic: bytes
    ordinary: bytes
    threshold: int
    chance: float
    further: float
    share: float

    def score(self, windows: int, words: int) -> float:
        """How likely a document of `words` different words is toxic if so many `windows` are over the threshold."""
        if not self.further:
            return self.share
        # Chance gives a Poisson number of windows, toxic wording a geometric number of further ones.
        expected, more = max(self.chance * words, 1e-9), self.further / (1 + self.further)
        steps = np.log(more * (windows - np.arange(min(windows, MOST_FURTHER))) / expected)
        ways = np.append(0.0, np.cumsum(steps))
        weight = math.log(self.share / (1 - self.share)) + math.log(1 - more) + ways.max() + math.log(np.exp(ways - ways.max()).sum())
        return 1 / (1 + math.exp(-min(max(weight, -500), 500)))

    def scores(self, gains: Gains, documents: list[set[str]]) -> list[float]:
        counts = gains.windows_over(documents, self.threshold) if self.further else [0] * len(documents)
        return [self.score(int(n), len(words)) for n, words in zip(counts, documents, strict=True)]


def _toxic_wording(documents: list[tuple[set[str], int]], evidence: int) -> bytes:
    """Words that at least `evidence` toxic documents share and that are ten times as frequent there, the most frequent last."""
    seen: tuple[Counter, Counter] = Counter(), Counter()
    totals = Counter(label for _, label in documents)
    for words, label in documents:
        seen[label].update(words)
    telling = [
        (n, word)
        for word, n in seen[1].items()
        if n >= evidence and (n + 0.5) / totals[1] > 10 * (seen[0][word] + 0.5) / max(1, totals[0])
    ]
    return " ".join(spelled(word) for _, word in sorted(telling)).encode("utf-8", "replace")[-TOXIC_BYTES:]


def _dictionary(words: list[str], size: int, samples: int) -> bytes:
    """A dictionary trained on groups of eight words; the words themselves where there are too few to train on."""
    order = np.random.default_rng(7).permutation(len(words))[: 8 * samples]
    groups = [" ".join(spelled(words[k]) for k in order[at : at + 8]) for at in range(0, len(order), 8)]
    encoded = [f"{FRAME}{group} ".encode("utf-8", "replace") for group in groups]
    try:
        return zstandard.train_dictionary(size, encoded).as_bytes()
    except zstandard.ZstdError:
        return b"".join(encoded)[-size:] or b" "


def fit_model(documents: Iterable[tuple[str | None, int]]) -> ToxicityModel:
    """Train on three quarters of the labelled texts and calibrate on the rest.

    Copies and most near copies count once, so that one much repeated text can't decide what is
    toxic. Without toxic or without ordinary examples, every text gets the
    share of toxic ones.
    """
    different: dict[tuple[int, ...], tuple[set[str], int]] = {}
    for text, label in documents:
        words = words_of(text)
        hashes = np.array([zlib.crc32(word.encode("utf-8", "replace")) for word in words] or [0], np.uint32)
        least = [int((hashes * factor).min()) for factor in SKETCH_FACTORS]
        different.setdefault((int(label), *least), (words, int(label)))
    examples = [different[key] for key in sorted(different, key=lambda key: zlib.crc32(repr(key).encode()))]
    labels = np.array([label for _, label in examples])
    share = float(np.mean(labels)) if len(labels) else 0.0
    if not 0 < share < 1:
        return ToxicityModel(b" ", b" ", 0, 0.0, 0.0, share)
    kept = [k for label in (0, 1) for n, k in enumerate(np.flatnonzero(labels == label)) if n % 4 == 3]
    kept = kept if 0 < labels[kept].sum() < len(kept) else list(range(len(labels)))
    held = set(kept) if len(kept) < len(labels) else set()
    seen = [x for k, x in enumerate(examples) if k not in held]
    ordinary = _dictionary([word for words, label in seen if not label for word in sorted(words)], ORDINARY_BYTES, 60_000)
    documents, truth = [examples[k][0] for k in kept], labels[kept]
    sizes, best = np.array([len(words) for words in documents]), None
    for evidence in EVIDENCE:
        frame = f" {FRAME}".encode()
        toxic, plain = ordinary + _toxic_wording(seen, evidence) + frame, ordinary + frame
        gains = Gains(toxic, plain)
        for threshold in THRESHOLDS:
            counts = gains.windows_over(documents, threshold)
            chance = (counts[truth == 0].sum() + 0.5) / (sizes[truth == 0].sum() + 1)
            further = max(0.5, float(np.mean(counts[truth == 1] - chance * sizes[truth == 1])))
            model = ToxicityModel(toxic, plain, threshold, float(chance), further, share)
            scores = np.array([model.score(int(n), int(size)) for n, size in zip(counts, sizes, strict=True)])
            loss = -np.mean(np.log(np.clip(np.where(truth == 1, scores, 1 - scores), 1e-6, 1)))
            if best is None or loss < best[0]:
                best = loss, model
    return best[1]


def train_toxicity(
    docs: DataFrame, labels: DataFrame, usable: Column | None = None, per_label: int = 3000, id_col: str = "doc_id", text_col: str = "text"
) -> ToxicityModel:
    """Fit a model on at most `per_label` labelled documents of each label.

    They are those with the smallest hashes of their ids, so reruns agree.
    `usable`: a condition on `labels` that rows to learn from must meet. Rows
    without id, label or text teach nothing.
    """
    usable = F.lit(True) if usable is None else usable
    marked = labels.where(usable & F.col(id_col).isNotNull()).select(id_col, F.col("toxic").alias("label"))
    chosen = None
    for label in (0, 1):
        part = marked.where(F.col("label") == label).distinct().orderBy(F.xxhash64(id_col), id_col).limit(per_label)
        chosen = part if chosen is None else chosen.union(part)
    found = docs.select(id_col, F.col(text_col).alias("text")).join(F.broadcast(chosen), id_col).where("text is not null")
    rows = found.select(id_col, "text", "label").toArrow().sort_by(id_col)
    return fit_model((text.as_py(), label.as_py()) for text, label in zip(rows.column("text"), rows.column("label"), strict=True))


def score_toxicity(docs: DataFrame, model: ToxicityModel, text_col: str = "text", name: str = "toxicity") -> DataFrame:
    """`docs` with column `name`: how likely each whole text is toxic, from 0 to 1.

    Null and empty texts have no windows and get the score of such texts. Other
    columns and repeated rows stay as they are; a column called `name` is replaced.
    """
    rows = docs.drop(name)
    at = rows.columns.index(text_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        gains = Gains(model.toxic, model.ordinary)
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                part = batch.slice(start, 500)
                scores = pa.array(model.scores(gains, [words_of(text) for text in part.column(at).to_pylist()]), pa.float64())
                yield pa.RecordBatch.from_arrays([*part.columns, scores], [*part.schema.names, name])

    schema = T.StructType([*rows.schema.fields, T.StructField(name, T.DoubleType())])
    return rows.mapInArrow(run, schema)


def held_out(id_col: str = "doc_id") -> Column:
    """Whether a document is kept for testing: a fifth of all ids, by checksum."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string")) % 5 == 0, F.lit(False))


def document_toxicity(spark, tables: str) -> DataFrame:
    """Every document with its score and the label this predicts, learnt from labelled documents that aren't held out."""
    docs = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text")
    model = train_toxicity(docs, spark.read.parquet(f"{tables}/labels.parquet"), ~held_out())
    return score_toxicity(docs, model, name="score").select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )
