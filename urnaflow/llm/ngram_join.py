"""Group documents that share most of their word shingles, exactly.

Equal sets of shingles are handled as one. Two filters leave the sets that can
have a similar one at all. Ordered by hash, the first shingles of two similar sets
must share some, so a set of whose first shingles too few occur elsewhere is out;
so is one that shares too few of all its shingles with the sets left. The rest is
dealt into pieces by the rare shingles they share, and each piece is searched with
inverted lists (see `overlap_search`).
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from urnaflow.llm.components import connected_components
from urnaflow.llm.overlap_search import InvertedLists, similar_groups
from urnaflow.llm.shingle_sets import shingle_sets
from urnaflow.llm.staging import cut
from urnaflow.operators.sizing import broadcast_if_small

#: Shingles that one task searches at a time, about.
PIECE_SHINGLES = 2_000_000

#: The first filter asks for one more shared shingle for so many of a set.
SHARED_STEP = 8

#: Rows that Python workers turn into sets at a time.
ROWS = 1000


def _identity(shingles: np.ndarray) -> int:
    """A number for a set: equal for equal sets."""
    return xxhash.xxh64_intdigest(shingles.tobytes(), len(shingles)) - 2**63


def _need(size: int, percent: int) -> int:
    return -(-percent * size // 100)


def set_sizes(docs: DataFrame, words: int) -> DataFrame:
    """`id`, `text_hash`, `size` and `set` (a number, null for empty sets) for each row of `id`, `text`, `text_hash`."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [(len(x), _identity(x) if len(x) else None) for x in shingle_sets(batch.column(1), words)]
            sizes, sets = (pa.array([x[k] for x in found], pa.int64()) for k in range(2))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(2), sizes, sets], ["id", "text_hash", "size", "set"])

    kind = docs.schema["id"].dataType.simpleString()
    return docs.select("id", "text", "text_hash").mapInArrow(run, f"id {kind}, text_hash long, size long, set long")


def _tokens(sets: Iterator[np.ndarray], leading: Callable[[int], int]) -> Iterator[pa.RecordBatch]:
    """`token` and `set` for the first shingles of each set, as many as `leading` tells for its size."""
    tokens, names = [], []
    for shingles in sets:
        if len(shingles):
            tokens.append(shingles[: leading(len(shingles))])
            names.append(_identity(shingles))
    if tokens:
        sets = np.repeat(np.array(names, np.int64), [len(x) for x in tokens])
        yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(tokens).view(np.int64)), pa.array(sets)], ["token", "set"])


def leading_tokens(texts: DataFrame, words: int, leading: Callable[[int], int]) -> DataFrame:
    """`token` and `set` for the first shingles, by hash, of each `text`."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS):
                yield from _tokens(shingle_sets(batch.column(0).slice(at, ROWS), words), leading)

    return texts.select("text").mapInArrow(run, "token long, set long")


def stored_tokens(sets: DataFrame) -> DataFrame:
    """`token` and `set` for each of a row's `shingles`."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS):
                yield from _tokens((np.frombuffer(x.as_py(), np.uint64) for x in batch.column(0).slice(at, ROWS)), lambda size: size)

    return sets.select("shingles").mapInArrow(run, "token long, set long")


def shared_counts(tokens: DataFrame) -> DataFrame:
    """`set` and `shared`: how many of its rows in `tokens` have a token that another set has too."""
    same = Window.partitionBy("token")
    ranges = tokens.withColumns({"low": F.min("set").over(same), "high": F.max("set").over(same)})
    return ranges.where("low < high").groupBy("set").agg(F.count("*").alias("shared"))


def rarest_tokens(tokens: DataFrame, percent: int) -> DataFrame:
    """Of sets that share enough tokens with others, the tokens of which similar sets must share one, the rarest."""
    counted = tokens.withColumn("sets", F.count("*").over(Window.partitionBy("token")))
    of_set = Window.partitionBy("set")
    ranked = counted.withColumns({
        "size": F.count("*").over(of_set), "shared": F.count_if(F.col("sets") > 1).over(of_set),
        "rank": F.row_number().over(of_set.orderBy("sets", "token")),
    }).withColumn("need", F.expr(f"({percent} * size + 99) div 100"))
    return ranked.where("shared >= need and rank <= size - need + 1").select("token", "set")


def stored_sets(texts: DataFrame, words: int) -> DataFrame:
    """`set`, `size` and `shingles` (64-bit hashes, sorted) of the different sets of the texts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: set[int] = set()
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS):
                found = {_identity(x): x for x in shingle_sets(batch.column(0).slice(at, ROWS), words) if len(x)}
                new = {name: x for name, x in found.items() if name not in known}
                known |= new.keys()
                columns = [pa.array(list(new), pa.int64()), pa.array([len(x) for x in new.values()], pa.int64())]
                yield pa.RecordBatch.from_arrays([*columns, pa.array([x.tobytes() for x in new.values()], pa.binary())], ["set", "size", "shingles"])

    return texts.select("text").mapInArrow(run, "set long, size long, shingles binary").dropDuplicates(["set"])


def _links(names: pa.Array, to: list[int]) -> pa.Table:
    return pa.table({"a": names, "b": names.take(pa.array(to, pa.int64()))})


def _groups_of_piece(percent: int):
    """Link each set of a piece to the first of its group."""

    def run(piece: pa.Table) -> pa.Table:
        piece = piece.combine_chunks().sort_by("set")
        sets = [np.frombuffer(x.as_py(), np.uint64) for x in piece.column("shingles")]
        return _links(piece.column("set").combine_chunks(), similar_groups(sets, percent).tolist())

    return run


def _links_to_piece(percent: int):
    """Link the asking sets to similar ones of the piece, one of each group."""

    def run(piece: pa.Table) -> pa.Table:
        asks = piece.column("asks").to_pylist()
        names, groups = (piece.column(x).to_pylist() for x in ("set", "group"))
        sets = [np.frombuffer(x.as_py(), np.uint64) for x in piece.column("shingles")]
        rest = [k for k, ask in enumerate(asks) if not ask]
        lists, found = InvertedLists([sets[k] for k in rest]), set()
        for k, ask in enumerate(asks):
            if ask:
                near = {groups[rest[n]]: names[rest[n]] for n in lists.similar(sets[k], percent)}
                found |= {(names[k], other) for group, other in near.items() if group != groups[k]}
        return pa.table({"a": pa.array([a for a, _ in found], pa.int64()), "b": pa.array([b for _, b in found], pa.int64())})

    return run


def similar_sets(sets: DataFrame, percent: int, piece_shingles: int = PIECE_SHINGLES) -> DataFrame:
    """`node` and `component` for the `set`s whose Jaccard similarity with another reaches `percent`, or that it may reach.

    Ordered by how many sets have them, the first shingles of similar sets have one
    in common. Sets that share one are linked, and each component of such links is
    searched in one piece. A component larger than `piece_shingles`
    is dealt into several: they are searched each, then the first set of every
    group found, and last the sets outside the largest group against all pieces.
    """
    least = F.min("set").over(Window.partitionBy("token"))
    links = rarest_tokens(stored_tokens(sets), percent).select(F.col("set").alias("a"), least.alias("b")).where("a <> b").distinct()
    blocks = connected_components(links).select(F.col("node").alias("set"), F.col("component").alias("block"))
    sizes = cut(sets.join(blocks, "set").select("set", "block", "size"))
    total = sizes.agg(F.sum("size")).first()[0] or 0
    large = sizes.groupBy("block").agg(F.sum("size").alias("n")).where(F.col("n") > piece_shingles)
    large = cut(large.select("block", F.ceil(F.col("n") / piece_shingles).alias("pieces")))
    bins = 2 * total // piece_shingles + 1
    dealt = sizes.join(broadcast_if_small(large), "block", "left").withColumns({
        "piece": F.when(F.col("pieces").isNull(), F.pmod(F.xxhash64("block"), F.lit(bins))).otherwise(
            F.xxhash64("block", F.pmod(F.xxhash64("set"), "pieces"))
        ),
    })
    pieces = cut(sets.select("set", "shingles").join(dealt, "set"))
    found = cut(pieces.select("piece", "set", "shingles").groupBy("piece").applyInArrow(_groups_of_piece(percent), "a long, b long"))
    if not large.isEmpty():
        found = found.union(_across_pieces(pieces.where("pieces is not null"), found, percent, piece_shingles))
        found = connected_components(found).select(F.col("node").alias("a"), F.col("component").alias("b"))
    return found.select(F.col("a").alias("node"), F.col("b").alias("component"))


def _across_pieces(pieces: DataFrame, found: DataFrame, percent: int, piece_shingles: int) -> DataFrame:
    """Links `a`, `b` that join groups of different pieces of one block."""
    columns = ["block", "pieces", "piece", "set", "size", "shingles"]
    firsts = pieces.join(found.select(F.col("b").alias("set")).distinct(), "set").select(columns)
    parts = firsts.groupBy("block").agg(F.ceil(F.sum("size") / piece_shingles).alias("parts"))
    firsts = firsts.join(parts, "block").withColumn("piece", F.xxhash64("block", F.pmod(F.xxhash64("set"), "parts")))
    joined = cut(firsts.select("piece", "set", "shingles").groupBy("piece").applyInArrow(_groups_of_piece(percent), "a long, b long"))

    groups = connected_components(found.union(joined)).select(F.col("node").alias("set"), F.col("component").alias("group"))
    grouped = cut(pieces.join(groups, "set", "left").select(*columns, F.coalesce("group", "set").alias("group")))
    sizes = grouped.groupBy("block", "group").agg(F.sum("size").alias("n"))
    sizes = sizes.groupBy("block").agg(
        F.max_by("group", F.struct("n", "group")).alias("main"), F.ceil((F.sum("n") - F.max("n")) / piece_shingles).alias("parts")
    )
    grouped = grouped.join(sizes.where("parts > 0"), "block")
    asking = grouped.where("group <> main").withColumns({
        "asks": F.lit(True), "part": F.pmod(F.xxhash64("set"), "parts"), "at": F.explode(F.sequence(F.lit(0).cast("long"), F.col("pieces") - 1)),
    })
    asked = grouped.withColumns({
        "asks": F.lit(False), "part": F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)), "at": F.pmod(F.xxhash64("set"), "pieces"),
    })
    met = asking.unionByName(asked).select(F.xxhash64("block", "at", "part").alias("piece"), "asks", "set", "group", "shingles")
    return joined.union(met.groupBy("piece").applyInArrow(_links_to_piece(percent), "a long, b long"))


def similar_documents(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 5, percent: int = 80, piece_shingles: int = PIECE_SHINGLES
) -> DataFrame:
    """Group documents that share at least `percent` of all their different shingles of `words` words.

    Returns one row per row of `docs`: `id_col`, `n_shingles` (different ones) and
    `component_id`, the smallest id that can be reached over links. A text with fewer
    words has one shingle of all its words; a text without words, or null, has none
    and is linked with nothing. Repeated rows stay repeated. Rows without id can join
    a group but never name it. Shingles are told apart by 64-bit hashes.
    """
    rows = docs.select(docs[id_col].alias("id"), docs[text_col].cast("string").alias("text"))
    rows = rows.withColumn("text_hash", F.xxhash64("text"))
    members = cut(set_sizes(rows, words))
    sets = members.where("set is not null").groupBy("set").agg(
        F.min("id").alias("first"), F.count("*").alias("copies"), F.min("size").alias("size"), F.min("text_hash").alias("text_hash")
    )
    tokens = leading_tokens(rows, words, lambda size: size - _need(size, percent) + size // SHARED_STEP + 1)
    enough = F.col("shared") >= F.col("copies") * F.expr(f"({percent} * size + 99) div 100 div {SHARED_STEP} + 1")
    candidates = cut(shared_counts(tokens).join(sets, "set").where(enough).select("text_hash"))
    kept = cut(stored_sets(rows.join(broadcast_if_small(candidates), "text_hash", "left_semi"), words))

    linked = similar_sets(kept, percent, piece_shingles).withColumnRenamed("node", "set")
    named = sets.join(linked, "set", "left").where("copies > 1 or component is not null")
    named = cut(named.select("set", "first", F.coalesce("component", "set").alias("component")))
    least = named.groupBy("component").agg(F.min("first").alias("component_id"))
    named = cut(named.join(least, "component").select("set", "component_id"))
    return members.join(broadcast_if_small(named), "set", "left").select(
        F.col("id").alias(id_col), F.col("size").alias("n_shingles"), F.coalesce("component_id", "id").alias("component_id")
    )


def similar_document_groups(spark: SparkSession, tables: str) -> DataFrame:
    """The group of each document among those that share four fifths of their shingles of five words."""
    return similar_documents(spark.read.parquet(f"{tables}/documents.parquet"))
