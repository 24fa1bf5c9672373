"""Personal data in texts: fixed patterns, and what weak supervision finds beyond them.

Email addresses, IP addresses, card and phone numbers have patterns and checks of
their own. Passwords, access tokens, identity numbers, postal addresses and names
of people have none, so labelers propose spans and three of them vote on each: one
looks at its shape, one for a word of a gazetteer, one at the context. Long runs of
letters and digits are voted on wherever they stand. Votes are counted over all
documents; for each kind, expectation-maximisation estimates from the counts how
reliable each labeler is and how likely each span is of that kind, and a logistic
classifier learns that from the votes and the span's length and digits.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from urnaflow.llm.proposals import LABELERS
from urnaflow.llm.staging import cut

#: Kinds with a fixed pattern, in the order in which they are listed.
KINDS = ("email", "ip", "card", "phone")

#: Kinds that are voted on: long runs, then what labelers propose. Each has vote counts of its own.
VOTED = ("secret", *LABELERS)

#: Patterns of votes and features that each kind can have.
PATTERNS = 3**5

LOCAL_PART = re.compile(r"[A-Za-z0-9._%+-]++")
DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
DOTTED_NUMBERS = re.compile(r"[0-9]++(?:\.[0-9]++)++")
NUMBER = re.compile(r"[0-9]+")
SPACED_DIGITS = re.compile(r"[0-9](?:[ -]?[0-9])++")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
ANY_DIGIT = re.compile(r"[0-9]")

#: Runs that may be secrets, and words that announce one.
LONG_RUN = re.compile(r"[A-Za-z0-9_-]{12,}+")
GAZETTEER = re.compile(r"\b(?:password|passwd|pwd|secret|token|api[_ -]?key|access[_ -]?key|auth|bearer|credential)s?\b", re.IGNORECASE)

#: How often a labeler is assumed to vote no, abstain and vote yes on spans of the kind.
MOSTLY_RIGHT = np.array([0.1, 0.3, 0.6])

#: Weight of that assumption for what labelers propose, as a share of all spans of a kind.
TRUST = 0.25

#: Characters before a run in which the labelers look.
CONTEXT = 24


def passes_luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(doubled)) % 10 == 0


def find_emails(text: str) -> list[tuple[int, int]]:
    """Addresses from left to right; each @ is looked at once, so long texts take time in proportion."""
    found, free, at = [], 0, text.find("@")
    while at >= 0:
        domain = DOMAIN.match(text, at + 1)
        if domain and at > free:
            first = at
            for part in LOCAL_PART.finditer(text, free, at):
                first = part.start() if part.end() == at else at
            if first < at:
                found.append((first, domain.end()))
                free = domain.end()
        at = text.find("@", max(at + 1, free))
        free = max(free, text.rfind("@", free, at) + 1) if at > 0 else free
    return found


def find_patterns(text: str) -> list[list[tuple[int, int]]]:
    """Start and end, in code points, of what each of `KINDS` finds."""
    emails = find_emails(text)
    if not ANY_DIGIT.search(text):
        return [emails, [], [], []]
    addresses = []
    for chain in DOTTED_NUMBERS.finditer(text):
        numbers = [number.span() for number in NUMBER.finditer(text, *chain.span())]
        for at in range(0, len(numbers) - 3, 4):
            if all(int("0" + text[a:b].lstrip("0")[:4]) <= 255 for a, b in numbers[at : at + 4]):
                addresses.append((numbers[at][0], numbers[at + 3][1]))
    cards = []
    for run in SPACED_DIGITS.finditer(text):
        digits = run[0].replace(" ", "").replace("-", "")
        if 16 <= len(digits) <= 19 and passes_luhn(digits):
            cards.append(run.span())
    phones = [run.span() for run in PHONE.finditer(text) if 8 <= sum(map(str.isdigit, run[0])) <= 15]
    return [emails, addresses, cards, phones]


def _features(first: int, end: int, digits: int) -> int:
    """A class of length and a class of the share of digits, as two base-3 digits."""
    size = 0 if end - first < 16 else 1 if end - first < 24 else 2
    return 3 * size + min(2, 4 * digits // (end - first))


def candidates(text: str, taken: list[tuple[int, int]]) -> list[tuple[int, int, int]]:
    """Spans outside the `taken` ones to vote on: start, end, and their kind, votes and features as one number.

    The number's last five base-3 digits are the votes of shape, gazetteer and
    context (0 no, 1 abstains, 2 yes), a class of length and a class of the share
    of digits; before them stands the position in `VOTED`.
    """
    found, covered, lowered = [], bytearray(len(text)), text.lower()
    for first, end in taken:
        covered[first:end] = b"\1" * (end - first)

    def propose(kind: int) -> None:
        for first, end, (shape, gazetteer, context) in LABELERS[VOTED[kind]](text, lowered):
            value = text[first:end]
            digits = sum(map(value.count, "0123456789"))
            # Values that are long runs are voted on with all other runs.
            is_run = kind == 1 and 0 < digits < end - first and LONG_RUN.fullmatch(value)
            if not is_run and covered.find(1, first, end) < 0:
                covered[first:end] = b"\1" * (end - first)
                votes = (shape * 3 + gazetteer) * 3 + context
                found.append((first, end, kind * PATTERNS + votes * 9 + _features(first, end, digits)))

    propose(1)
    for run in LONG_RUN.finditer(text) if ANY_DIGIT.search(text) else ():
        digits = sum(map(run[0].count, "0123456789"))
        first, end = run.span()
        if not 0 < digits < end - first or covered.find(1, first, end) >= 0:
            continue
        letters = set(run[0]) - set("0123456789")
        before = text[max(0, first - CONTEXT) : first]
        shape = 2 if letters <= set("abcdef") or letters <= set("ABCDEF") else 0 if digits < 3 else 1
        gazetteer = 2 if GAZETTEER.search(before) else 1
        signs = 2 if before.rstrip().endswith(("=", ":", '"', "'", "`")) else 0
        found.append((first, end, ((shape * 3 + gazetteer) * 3 + signs) * 9 + _features(first, end, digits)))
    for kind in range(2, len(VOTED)):
        propose(kind)
    return sorted(found, key=lambda span: (VOTED.index(VOTED[span[2] // PATTERNS]), span[0]))


def pattern_digits(pattern: np.ndarray) -> np.ndarray:
    """The five base-3 digits of each pattern."""
    return np.asarray(pattern)[:, None] // 3 ** np.arange(4, -1, -1) % 3


def chances(patterns: np.ndarray, counts: np.ndarray, trust: float = 0) -> np.ndarray:
    """How likely a span with each pattern is of its kind, from how often each pattern occurs.

    Expectation-maximisation starts from the majority of votes and estimates for
    each labeler how it votes on spans of the kind and on others. The classifier is
    then fitted to the chances this gives. `trust`: the weight, as a share of all
    spans, of the assumption that labelers are mostly right; it matters where nearly
    all that is proposed is of the kind, so that counts alone can't tell two groups.
    """
    digits = pattern_digits(patterns)
    votes = digits[:, :3]
    chance = np.clip(0.5 + 0.2 * (votes - 1).sum(axis=1), 0.05, 0.95)
    for _ in range(100):
        score = np.zeros(len(patterns))
        for weight, sign in ((counts * chance, 1), (counts * (1 - chance), -1)):
            score += sign * np.log(weight.sum() + 1 + trust * counts.sum())
            for labeler in range(3):
                table = np.bincount(votes[:, labeler], weight, 3) + 0.5 + trust * counts.sum() * MOSTLY_RIGHT[::sign]
                score += sign * np.log(table / table.sum())[votes[:, labeler]]
        chance = 1 / (1 + np.exp(-np.clip(score, -30, 30)))
    features = np.concatenate([np.ones((len(patterns), 1)), *(digits[:, k, None] == np.arange(3) for k in range(5))], axis=1)
    weights = np.zeros(features.shape[1])
    for _ in range(50):
        fitted = 1 / (1 + np.exp(-np.clip(features @ weights, -30, 30)))
        slope = features.T @ (counts * (chance - fitted)) - 0.1 * weights
        curve = (features * (counts * fitted * (1 - fitted))[:, None]).T @ features + 0.1 * np.eye(len(weights))
        weights += np.linalg.solve(curve, slope)
    return 1 / (1 + np.exp(-np.clip(features @ weights, -30, 30)))


def find_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Personal data in every whole text of `docs`.

    Returns one row per row: `id_col`, `n_email`, `n_ip`, `n_card`, `n_phone`,
    `n_secret`, `patterns` (what the fixed patterns found, as kind:start:end in
    code points, by kind and start, joined by commas) and `spans` (the same with
    secrets, identity numbers, addresses and names at its end). Null counts as an
    empty text.
    """
    rows = docs.select(docs[id_col].alias("id"), docs[text_col].cast("string").alias("text"))
    schema = (
        f"id {rows.schema['id'].dataType.simpleString()}, "
        "counts array<long>, patterns string, first array<long>, end array<long>, votes array<long>"
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, patterns, runs = [], [], []
            for text in batch.column(1):
                text = text.as_py() or ""
                found = find_patterns(text)
                counts.append([len(spans) for spans in found])
                named = zip(KINDS, found, strict=True)
                patterns.append(",".join(f"{kind}:{first}:{end}" for kind, spans in named for first, end in spans))
                taken = [span for spans in found for span in spans]
                runs.append(candidates(text, taken))
            numbers = pa.list_(pa.int64())
            lists = [pa.array([[row[k] for row in found] for found in runs], numbers) for k in range(3)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(counts, numbers), pa.array(patterns, pa.string()), *lists],
                ["id", "counts", "patterns", "first", "end", "votes"],
            )

    found = cut(rows.mapInArrow(run, schema))
    votes = found.select(F.explode("votes").alias("pattern")).groupBy("pattern").count().orderBy("pattern").collect()
    patterns, counts = (np.array([row[k] for row in votes], np.int64) for k in range(2))
    likely = []
    for kind in range(len(VOTED)):
        of_kind = patterns // PATTERNS == kind
        if of_kind.any():
            sure = chances(patterns[of_kind] % PATTERNS, counts[of_kind], TRUST if kind else 0) >= 0.5
            likely += patterns[of_kind][sure].tolist()
    runs = F.filter(F.arrays_zip("first", "end", "votes"), lambda x: x["votes"].isin(likely) if likely else F.lit(False))
    kinds = F.array(*map(F.lit, VOTED))
    name = lambda x: F.get(kinds, F.floor(x["votes"] / PATTERNS).cast("int"))
    voted = F.transform(runs, lambda x: F.concat_ws(":", name(x), x["first"].cast("string"), x["end"].cast("string")))
    secrets = F.filter(voted, lambda x: x.startswith("secret:"))
    spans = F.concat(F.filter(F.array("patterns"), lambda x: x != ""), voted)
    return found.select(
        F.col("id").alias(id_col), *[F.col("counts")[k].alias(f"n_{kind}") for k, kind in enumerate(KINDS)],
        F.size(secrets).cast("long").alias("n_secret"), "patterns", F.array_join(spans, ",").alias("spans"),
    )


def personal_data_in_documents(spark, tables: str) -> DataFrame:
    """Where every document has personal data, by fixed patterns and by votes."""
    found = find_personal_data(spark.read.parquet(f"{tables}/documents.parquet"))
    return found.select(
        "doc_id", "n_email", "n_ip", "n_card", "n_phone", F.sha2("patterns", 256).alias("base_sha256"), "spans", "n_secret"
    )
