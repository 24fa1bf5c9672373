"""Structured Streaming over arriving log-file deliveries.

Deliveries land as Parquet files of log-line rows (path, line_no, line,
file_modified_at); a path's rows with one delivery time arrive together.

Nothing stored is ever changed. Each micro-batch writes what it derives to
folders of its own, ``epoch=N``, and lists its deliveries in one more such folder
last. A file's current rows are those of the epoch that holds its latest delivery,
so a delivery listed late replaces nothing newer. A batch that died halfway is run
again by Spark under the same number and replaces only its own folders.

As epochs pile up, `compact` writes their current rows to one new folder and marks
it last; from then on readers take that folder and the epochs after it.

Vote statistics pool the files of a section. A batch computes anew the sections
in which its files vote or ever voted, and a section's current rows are those of
the last epoch that computed it. Turnout needs no such step: windows are counted
per file, and the counts of current files are added when the table is read.
"""

from __future__ import annotations

import uuid
from collections.abc import Collection
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from urnaflow import functions as fx
from urnaflow.operators import ingest, metrics
from urnaflow.operators.sizing import broadcast_if_small
from urnaflow.plans.pipeline import vote_events_of
from urnaflow.sources.sinks import overwrite_parquet
from urnaflow.sources.tables import (
    LOG_LINES_SCHEMA,
    RAW_EVENT_COLUMNS,
    RAW_EVENTS_SCHEMA,
    STATISTICS_COLUMNS,
    VOTE_EVENT_COLUMNS,
    VOTE_EVENTS_SCHEMA,
    VOTE_STATISTICS_SCHEMA,
)
from urnaflow.sources.versions import mark, names_in

FILE = "log_file_name"
SECTION = ("NR_TURNO", "SG_UF", "NR_ZONA", "NR_SECAO")
SECTION_SCHEMA = "NR_TURNO tinyint, SG_UF string, NR_ZONA string, NR_SECAO string"
TURNOUT_WINDOW = "15 minutes"
TURNOUT_COLUMNS = ("window_start", "window_end", "uf", "turno", "votes")
TURNOUT_SCHEMA = "window_start timestamp_ntz, window_end timestamp_ntz, uf string, turno string, votes bigint"

#: What a stream can keep current.
RAW_EVENTS, STATISTICS, TURNOUT = "raw_events", "vote_statistics", "live_turnout"
OUTPUTS = (RAW_EVENTS, STATISTICS, TURNOUT)

DELIVERIES_SCHEMA = f"{FILE} string, file_modified_at timestamp"
REJECTS_SCHEMA = f"{FILE} string, line_no bigint, reason string"
COMPACTED = "compacted"

#: Tables whose current rows are those of current files.
BY_FILE = {
    RAW_EVENTS: RAW_EVENTS_SCHEMA,
    "ingest_rejects": REJECTS_SCHEMA,
    "vote_events": f"{VOTE_EVENTS_SCHEMA}, zone_bucket int",
    TURNOUT: f"{FILE} string, {TURNOUT_SCHEMA}",
}

#: Folders over which an epoch's votes are spread by zone; a batch reads only those of its zones.
ZONE_BUCKETS = 256

@dataclass(frozen=True)
class Tables:
    """Tables that a delivery stream keeps under ``root``, beside its checkpoint.

    The two belong together: a stream without its checkpoint would number its
    batches from zero again.
    """

    root: str

    @property
    def checkpoint(self) -> str:
        return f"{self.root}/checkpoint"

    def write(self, name: str, epoch: int, rows: DataFrame) -> None:
        """Write one epoch's rows of a table; a second try replaces the first."""
        overwrite_parquet(rows, f"{self.root}/{name}/epoch={epoch}")

    def compacted(self, spark: SparkSession) -> tuple[int, str]:
        """The last epoch that was compacted, -1 if none was, and the folder with the rows up to it."""
        marks = names_in(spark, f"{self.root}/{COMPACTED}/marks")
        if not marks:
            return -1, ""
        epoch, folder = marks[-1].split(",")
        return int(epoch), f"{self.root}/{COMPACTED}/{folder}"

    def read(self, spark: SparkSession, name: str, schema: str) -> DataFrame:
        """Rows of all epochs with their ``epoch``, but for rows that compaction found replaced."""
        def stored(*folders: str, base: str) -> DataFrame:
            return spark.read.schema(f"{schema}, epoch bigint").option("basePath", base).parquet(*folders)

        last, folder = self.compacted(spark)
        base, gathered = f"{self.root}/{name}", f"{folder}/{name}"
        later = [f"{base}/{x}" for x in names_in(spark, base) if x.startswith("epoch=") and int(x[6:]) > last]
        parts = [stored(*later, base=base)] if later else []
        if folder and name in names_in(spark, folder):
            parts.append(stored(gathered, base=gathered))
        return reduce(DataFrame.unionByName, parts) if parts else stored(base, base=base)


def _matching(rows: DataFrame, keys: DataFrame, on: Collection[str]) -> DataFrame:
    """``rows`` whose ``on`` columns equal those of a row of ``keys``, NULL being a value."""
    small = broadcast_if_small(keys.select(*[F.col(c).alias(f"_key_{c}") for c in on]))
    same = [F.col(c).eqNullSafe(F.col(f"_key_{c}")) for c in on]
    return rows.join(small, same, "left_semi")


def _current_files(spark: SparkSession, tables: Tables) -> DataFrame:
    """Each file with the epoch of its latest delivery; of equal times, the later epoch."""
    listed = tables.read(spark, "deliveries", DELIVERIES_SCHEMA)
    return listed.groupBy(FILE).agg(F.max(F.struct("file_modified_at", "epoch"))["epoch"].alias("epoch"))


def _current(spark: SparkSession, tables: Tables, name: str, schema: str) -> DataFrame:
    return _matching(tables.read(spark, name, schema), _current_files(spark, tables), (FILE, "epoch"))


def _computed_sections(spark: SparkSession, tables: Tables) -> DataFrame:
    """Each section with the last epoch that computed it."""
    return tables.read(spark, "computed_sections", SECTION_SCHEMA).groupBy(*SECTION).agg(F.max("epoch").alias("epoch"))


def _section_of_vote() -> list[Column]:
    """The section of a vote event, as the statistics publish it."""
    sources = (F.col("turno").try_cast("tinyint"), F.col("uf"), F.col("zona"), F.col("secao"))
    return [source.alias(name) for source, name in zip(sources, SECTION, strict=True)]


def _zone_bucket() -> Column:
    return F.pmod(F.hash("SG_UF", "NR_ZONA"), F.lit(ZONE_BUCKETS)).alias("zone_bucket")


def _cast_votes_by_file(votes: DataFrame) -> DataFrame:
    """Recorded votes of each file per 15-minute window of machine time."""
    recorded = votes.where(fx.is_cast(F.col("operation")) & F.col("datetime").isNotNull())
    counts = recorded.groupBy(FILE, F.window("datetime", TURNOUT_WINDOW).alias("w"), "uf", "turno").agg(
        F.count("*").alias("votes")
    )
    return counts.select(
        FILE, F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "uf", "turno", "votes"
    )


def _write_votes(votes: DataFrame, tables: Tables, epoch: int) -> DataFrame:
    """Store an epoch's vote events by zone and the sections of each file; return the stored votes."""
    spark = votes.sparkSession
    placed = votes.select(*VOTE_EVENT_COLUMNS, *_section_of_vote()).select("*", _zone_bucket()).drop(*SECTION)
    folder = f"{tables.root}/vote_events/epoch={epoch}"
    placed.hint("rebalance", "zone_bucket").write.mode("overwrite").partitionBy("zone_bucket").parquet(folder)
    stored = spark.read.schema(VOTE_EVENTS_SCHEMA).parquet(folder)
    tables.write("file_sections", epoch, stored.select(FILE, *_section_of_vote()).distinct())
    return stored


def _recompute_sections(spark: SparkSession, tables: Tables, epoch: int) -> None:
    """Statistics of the sections in which the epoch's files vote or ever voted."""
    listed = tables.read(spark, "deliveries", f"{FILE} string")
    file_sections = tables.read(spark, "file_sections", f"{FILE} string, {SECTION_SCHEMA}")
    touched = _matching(file_sections, listed.where(F.col("epoch") == epoch), (FILE,)).select(*SECTION).distinct()
    buckets = [row.zone_bucket for row in touched.select(_zone_bucket()).distinct().collect()]
    votes = _current(spark, tables, "vote_events", BY_FILE["vote_events"])
    in_zones = votes.where(F.col("zone_bucket").isin(buckets)).select(*VOTE_EVENT_COLUMNS, *_section_of_vote())
    pooled = _matching(in_zones, touched, SECTION).select(*VOTE_EVENT_COLUMNS)
    tables.write(STATISTICS, epoch, metrics.vote_statistics(pooled))
    tables.write("computed_sections", epoch, touched)


def apply_batch(batch: DataFrame, epoch: int, tables: Tables, outputs: Collection[str] = OUTPUTS) -> None:
    """Bring the tables named by ``outputs`` up to date with a batch of deliveries.

    Applying a batch again under the same number, also after a try that stopped
    anywhere, leaves the tables as one full run does.
    """
    spark = batch.sparkSession
    if RAW_EVENTS in outputs:
        tables.write(RAW_EVENTS, epoch, ingest.raw_events(batch))
        tables.write("ingest_rejects", epoch, ingest.ingest_rejects(batch).withColumnRenamed("path", FILE))
    if STATISTICS in outputs or TURNOUT in outputs:
        votes = vote_events_of(batch)
        if STATISTICS in outputs:
            votes = _write_votes(votes, tables, epoch)
        if TURNOUT in outputs:
            tables.write(TURNOUT, epoch, _cast_votes_by_file(votes))
    tables.write("deliveries", epoch, ingest.latest_delivery_keys(batch).withColumnRenamed("path", FILE))
    if STATISTICS in outputs:
        _recompute_sections(spark, tables, epoch)


def _needed(spark: SparkSession, tables: Tables, name: str) -> DataFrame:
    """The rows of a table that readers or later batches still need, with their ``epoch``."""
    if name == "deliveries":
        last = F.max(F.struct("file_modified_at", "epoch")).alias("last")
        return tables.read(spark, name, DELIVERIES_SCHEMA).groupBy(FILE).agg(last).select(FILE, "last.*")
    if name == "file_sections":
        sections = tables.read(spark, name, f"{FILE} string, {SECTION_SCHEMA}")
        return sections.groupBy(FILE, *SECTION).agg(F.max("epoch").alias("epoch"))
    if name == "computed_sections":
        return _computed_sections(spark, tables)
    if name == STATISTICS:
        return _matching(tables.read(spark, name, VOTE_STATISTICS_SCHEMA), _computed_sections(spark, tables), (*SECTION, "epoch"))
    return _current(spark, tables, name, BY_FILE[name])


def compact(spark: SparkSession, tables: Tables, through: int) -> None:
    """Gather what is still needed of all epochs up to ``through``, which must be complete, in one folder.

    Reads that have begun are not disturbed, and a run that dies changes nothing.
    What was compacted may be removed once no one reads it any more.
    """
    folder = uuid.uuid4().hex
    for name in names_in(spark, tables.root):
        if name in (*BY_FILE, STATISTICS, "deliveries", "file_sections", "computed_sections"):
            layout = ["zone_bucket"] if name == "vote_events" else []
            rows = _needed(spark, tables, name).where(F.col("epoch") <= through).hint("rebalance", *layout)
            rows.write.partitionBy(*layout).parquet(f"{tables.root}/{COMPACTED}/{folder}/{name}")
    mark(spark, f"{tables.root}/{COMPACTED}/marks", f"{through:012d},{folder}")


def read_delivery_stream(spark: SparkSession, landing: str, files_per_batch: int | None = None) -> DataFrame:
    """Arriving deliveries, oldest file first, with the declared schema."""
    reader = spark.readStream.schema(LOG_LINES_SCHEMA).option("latestFirst", "false")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(landing)


def start(
    spark: SparkSession,
    landing: str,
    tables: Tables,
    outputs: Collection[str] = OUTPUTS,
    files_per_batch: int | None = None,
) -> StreamingQuery:
    """Start or resume the stream that keeps ``outputs`` current; a resumed stream
    must name the outputs that it began with."""

    def apply(batch: DataFrame, epoch: int) -> None:
        apply_batch(batch, epoch, tables, outputs)

    return (
        read_delivery_stream(spark, landing, files_per_batch)
        .writeStream.foreachBatch(apply)
        .option("checkpointLocation", tables.checkpoint)
        .start()
    )


def raw_events_table(spark: SparkSession, tables: Tables) -> DataFrame:
    """Raw events of each file's latest delivery."""
    return _current(spark, tables, RAW_EVENTS, BY_FILE[RAW_EVENTS]).select(*RAW_EVENT_COLUMNS)


def rejects_table(spark: SparkSession, tables: Tables) -> DataFrame:
    """Rejected lines of each file's latest delivery."""
    rejects = _current(spark, tables, "ingest_rejects", REJECTS_SCHEMA)
    return rejects.select(F.col(FILE).alias("path"), "line_no", "reason")


def statistics_table(spark: SparkSession, tables: Tables) -> DataFrame:
    """One row per vote of all current files."""
    rows = tables.read(spark, STATISTICS, VOTE_STATISTICS_SCHEMA)
    return _matching(rows, _computed_sections(spark, tables), (*SECTION, "epoch")).select(*STATISTICS_COLUMNS)


def turnout_table(spark: SparkSession, tables: Tables) -> DataFrame:
    """Recorded votes per state, round and 15-minute window."""
    counts = _current(spark, tables, TURNOUT, BY_FILE[TURNOUT])
    return counts.groupBy("window_start", "window_end", "uf", "turno").agg(F.sum("votes").alias("votes")).select(
        *TURNOUT_COLUMNS
    )
