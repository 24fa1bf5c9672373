"""Shards of equal row counts that keep linked documents together, by balanced label propagation.

Linked documents start evenly spread over the shards. In each round every one of
them asks to move to the shard where most of its neighbours are, itself included.
How many may go from one shard to another follows from quotas: as many as come
the other way, and as many more as the target has room for. A shard that had to
turn documents away isn't asked in the next round, so they gather elsewhere.
Documents without links fill the room that is left.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from urnaflow.llm.staging import cut, numbered

#: Rounds of moves, at most; each one ends early when nothing can move.
MOST_ROUNDS = 8


def move_quotas(wanted: dict[tuple[int, int], int], room: list[int]) -> dict[tuple[int, int], int]:
    """How many documents may move between each two shards.

    Moves that are met by as many in the other direction are free; the rest
    takes up the `room` of the shard they go to, larger requests first.
    """
    room = list(room)
    granted = {(a, b): min(n, wanted.get((b, a), 0)) for (a, b), n in wanted.items()}
    for (a, b), n in sorted(wanted.items(), key=lambda x: (-x[1], x[0])):
        more = max(0, min(n - granted[a, b], room[b]))
        granted[a, b] += more
        room[b] -= more
    return granted


def place_linked(members: DataFrame, capacity: list[int]) -> DataFrame:
    """Shard of each document of `members` (`row`, `link`): documents with a common `link` are neighbours.

    Holds no more than `capacity[s]` documents in shard s. Returns `row` and `shard`.
    """
    shards = len(capacity)
    rows = members.select("row").distinct()
    total = rows.count()
    start = numbered(rows, [], ["row"], total, "n")
    placed = cut(start.select("row", (F.col("n") % shards).cast("int").alias("shard")))
    full: list[int] = []
    for turn in range(MOST_ROUNDS):
        near = members.join(placed, "row").groupBy("link", "shard").agg(F.count("*").alias("n"))
        votes = members.join(near, "link").groupBy("row", "shard").agg(
            F.sum("n").alias("n"), F.max(F.xxhash64(F.lit(turn), "link", "shard")).alias("tie")
        )
        mine = placed.select("row", F.col("shard").alias("own"))
        possible = votes.join(mine, "row").where(~F.col("shard").isin(full) | (F.col("shard") == F.col("own")))
        best = possible.groupBy("row").agg(F.max(F.struct("n", "tie", "shard")).alias("best"))
        asked = cut(placed.join(best, "row").select("row", "shard", F.col("best.shard").alias("to")))
        held = {r[0]: r[1] for r in asked.groupBy("shard").count().collect()}
        wanted = {(r[0], r[1]): r[2] for r in asked.where("shard <> to").groupBy("shard", "to").count().collect()}
        granted = move_quotas(wanted, [capacity[s] - held.get(s, 0) for s in range(shards)])
        before, full = full, sorted({to for (of, to), n in wanted.items() if granted[of, to] < n})
        if not sum(granted.values()):
            if full == before or not full:
                break
            continue
        quotas = members.sparkSession.createDataFrame([(*k, n) for k, n in granted.items()], "shard int, to int, quota long")
        movers = numbered(asked.where("shard <> to"), ["shard", "to"], ["row"], sum(wanted.values()), "n")
        moved = movers.join(F.broadcast(quotas), ["shard", "to"]).where("n < quota").select("row", F.col("to").alias("shard"))
        stay = placed.join(moved.select("row"), "row", "left_anti")
        placed = cut(stay.select("row", "shard").union(moved))
    return placed


def assign_shards(docs: DataFrame, shards: int = 8, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Put documents into shards whose row counts differ by one at most, equal texts together where they fit.

    Returns one row per row of `docs`: `id_col`, `copy` (numbers repeated ids
    from 0), `size` (UTF-8 bytes of the text plus 1), `text_crc32`, `shard` and
    `slot`, gapless from 0 in each shard. Null counts as an empty text.
    """
    text = F.coalesce(docs[text_col].cast("string"), F.lit(""))
    measured = docs.select(
        docs[id_col].alias("id"), (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"), F.xxhash64(text).alias("text_hash"),
    )
    copy = F.row_number().over(Window.partitionBy("id").orderBy("text_hash")) - 1
    rows = cut(measured.withColumn("copy", copy).withColumn("row", F.struct("id", "copy")))
    link = F.struct("text_hash", "text_crc32", "size")
    total = rows.count()
    capacity = [(total + shards - 1 - s) // shards for s in range(shards)]
    groups = rows.groupBy(link.alias("link")).count().where("count > 1").select("link")
    members = cut(rows.select("row", link.alias("link")).join(groups, "link"))
    placed = place_linked(members, capacity)
    held = {r[0]: r[1] for r in placed.groupBy("shard").count().collect()}
    alone = rows.join(placed.select("row"), "row", "left_anti").select("row")
    ends, at = [], 0
    for s in range(shards):
        at += capacity[s] - held.get(s, 0)
        ends.append(at)
    fill = F.coalesce(*[F.when(F.col("n") < end, F.lit(s)) for s, end in enumerate(ends)])
    filled = numbered(alone, [], ["row"], total, "n").select("row", fill.cast("int").alias("shard"))
    settled = rows.join(placed.union(filled), "row")
    result = numbered(settled, ["shard"], ["id", "copy"], total, "slot")
    return result.select(F.col("id").alias(id_col), "copy", "size", "text_crc32", "shard", "slot")


def with_shards(docs: DataFrame, shards: int = 8, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """`docs` with the columns `shard` and `slot`, in place of any columns so named."""
    placed = assign_shards(docs, shards, id_col, text_col).select(F.col(id_col).alias("of"), F.col("copy").alias("nth"), "shard", "slot")
    text_hash = F.xxhash64(F.coalesce(docs[text_col].cast("string"), F.lit("")))
    whole = docs.select(
        docs[id_col].alias("id"), text_hash.alias("text_hash"), F.struct(*docs.drop("shard", "slot").columns).alias("doc")
    )
    counted = whole.withColumn("copy", F.row_number().over(Window.partitionBy("id").orderBy("text_hash")) - 1)
    same_row = F.col("id").eqNullSafe(F.col("of")) & (F.col("copy") == F.col("nth"))
    return counted.join(placed, same_row).select("doc.*", "shard", "slot")


def document_shards(spark, tables: str) -> DataFrame:
    """All documents in eight shards of even row counts."""
    placed = assign_shards(spark.read.parquet(f"{tables}/documents.parquet"))
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )
