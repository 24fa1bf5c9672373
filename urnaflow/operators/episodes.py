"""Carry polling-place context through each log and cut it into votes.

Within a file, a line takes the last context value announced at or before
its time, and its vote number is the count of recorded-vote (CAST) lines at
or before its time, minus one on a CAST line so the CAST closes its own vote.

Both are prefix scans over a file in time order. A plain window partitioned
by file would put a whole machine log in one task, and a faulty machine can
write a large share of all lines. The scan is therefore split in two levels:

1. lines are pre-aggregated to one row per (file, second): CAST count and,
   per field, the value of the latest line of that second naming it;
2. the running sums run over those per-second rows (at most one per second
   of the machine's clock, however many lines it wrote), and the result is
   joined back to the vote lines on (file, second).

Lines are shuffled once, hashed on (file, second), and repeat removal,
per-second aggregation and the join back all reuse that partitioning.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from urnaflow import functions as fx
from urnaflow import profile
from urnaflow.functions.parsing import epoch_ntz
from urnaflow.operators.sizing import deal, tasks_for
from urnaflow.profile import ContextField
from urnaflow.sources.tables import VOTE_EVENT_COLUMNS

FILE = "log_file_name"
TIME_KEY = "_tkey"
# Kind of a prepared line: 0 names context only, 1 is a vote message, 2 is
# a CAST. Both branches of the join back read it (one counts CASTs, the
# other keeps vote lines), so the plan shares one shuffle of the lines.
KIND = "_kind"


def _is_cast_kind() -> Column:
    return F.col(KIND) == 2
_NULL_TIME_KEY = -(2**63)


def time_key(datetime: Column) -> Column:
    """Whole seconds since 1970 of a zone-less time; a NULL time sorts first."""
    return F.coalesce(fx.seconds_between(epoch_ntz(), datetime), F.lit(_NULL_TIME_KEY))


def vote_relevant(fields: Sequence[ContextField] = profile.CONTEXT_FIELDS) -> Column:
    """Raw events that matter to vote cutting: vote messages and lines naming
    context, of the voting and context applications."""
    op = F.col("operation")
    return F.col("operation_label_2").isin(*profile.VOTE_APPS) & (
        fx.is_vote_message(op) | fx.names_any_context(op, fields)
    )


def may_be_vote_relevant(
    line: Column, fields: Sequence[ContextField] = profile.CONTEXT_FIELDS
) -> Column:
    """Cheap test on the unparsed line, true for every vote-relevant line.

    A parsed field is a substring of its line, so a line lacking the
    application names, or lacking every vote message and guard word, cannot
    be relevant. It lets the scan drop most lines before splitting them.
    """
    app = F.lit(False)
    for name in profile.VOTE_APPS:
        app = app | line.contains(name)
    text = F.lit(False)
    for word in (*profile.VOTE_MESSAGES, *[f.guard for f in fields]):
        text = text | line.contains(word)
    return app & text


def prepare_lines(
    raw: DataFrame,
    fields: Sequence[ContextField] = profile.CONTEXT_FIELDS,
    on_miss: str = "blank",
) -> DataFrame:
    """Vote-relevant raw events with their time key, line kind and own
    context values; extra columns of ``raw`` (such as the delivery time)
    are kept."""
    op = F.col("operation")
    extra = [c for c in raw.columns if c == "file_modified_at"]
    return raw.where(vote_relevant(fields)).select(
        FILE,
        "uf",
        "datetime",
        "line_no",
        "operation",
        *extra,
        time_key(F.col("datetime")).alias(TIME_KEY),
        F.when(fx.is_cast(op), 2).when(fx.is_vote_message(op), 1).otherwise(0).alias(KIND),
        *[fx.own_context_value(op, f, on_miss).alias(f"_own_{f.name}") for f in fields],
    )


def cluster_by_second(prepared: DataFrame, tasks: int) -> DataFrame:
    """Hash-partition prepared lines on (file, second) for the scans below."""
    return prepared.repartition(tasks, F.col(FILE), F.col(TIME_KEY))


def _per_second(prepared: DataFrame, fields: Sequence[ContextField]) -> DataFrame:
    own = {f.name: F.col(f"_own_{f.name}") for f in fields}
    return prepared.groupBy(FILE, TIME_KEY).agg(
        F.count_if(_is_cast_kind()).alias("_sec_cast"),
        *[
            F.max_by(own[f.name], F.when(own[f.name].isNotNull(), F.col("line_no"))).alias(
                f"_sec_{f.name}"
            )
            for f in fields
        ],
    )


def _finish(joined: DataFrame, fields: Sequence[ContextField], cum: Column, value) -> DataFrame:
    cols = {
        "datetime": F.col("datetime"),
        "operation": F.col("operation"),
        FILE: F.col(FILE),
        "line_no": F.col("line_no"),
        "vote_local_id": (cum - _is_cast_kind().cast("int")).cast("bigint"),
        "uf": F.col("uf"),
    }
    for f in fields:
        v = value(f)
        if f.name in profile.BLANK_AS_NULL_FIELDS:
            v = F.when(v != "", v)
        cols[f.name] = v
    return joined.select(*[cols[c].alias(c) for c in VOTE_EVENT_COLUMNS])


def number_votes(
    prepared: DataFrame,
    tasks: int,
    ties: str = "peers",
    fields: Sequence[ContextField] = profile.CONTEXT_FIELDS,
) -> DataFrame:
    """Vote events of prepared lines already clustered by (file, second) in ``tasks`` parts.

    ``ties="peers"``: lines of one second are peers and share the state
    after the whole second (among them the highest line_no names the
    context). ``ties="line"``: lines are taken one at a time in
    (time, line_no) order.
    """
    if ties not in ("peers", "line"):
        raise ValueError(f"ties must be 'peers' or 'line', not {ties!r}")
    per_second = _per_second(prepared, fields).repartition(tasks, FILE)
    by_file = Window.partitionBy(FILE).orderBy(TIME_KEY)
    votes_only = F.col(KIND) >= 1

    if ties == "peers":
        upto = by_file.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        prefix = per_second.select(
            FILE,
            TIME_KEY,
            F.sum("_sec_cast").over(upto).alias("_cum"),
            *[F.last(f"_sec_{f.name}", ignorenulls=True).over(upto).alias(f"_ctx_{f.name}") for f in fields],
        )
        joined = prepared.where(votes_only).join(prefix, [FILE, TIME_KEY])
        return _finish(joined, fields, F.col("_cum"), lambda f: F.col(f"_ctx_{f.name}"))

    before = by_file.rowsBetween(Window.unboundedPreceding, -1)
    carry = per_second.select(
        FILE,
        TIME_KEY,
        F.coalesce(F.sum("_sec_cast").over(before), F.lit(0)).alias("_carry"),
        *[F.last(f"_sec_{f.name}", ignorenulls=True).over(before).alias(f"_car_{f.name}") for f in fields],
    )
    in_second = Window.partitionBy(FILE, TIME_KEY).orderBy("line_no").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    within = prepared.select(
        *prepared.columns,
        F.sum(_is_cast_kind().cast("int")).over(in_second).alias("_in"),
        *[F.last(f"_own_{f.name}", ignorenulls=True).over(in_second).alias(f"_in_{f.name}") for f in fields],
    )
    joined = within.where(votes_only).join(carry, [FILE, TIME_KEY])
    return _finish(
        joined,
        fields,
        F.col("_carry") + F.col("_in"),
        lambda f: F.coalesce(F.col(f"_in_{f.name}"), F.col(f"_car_{f.name}")),
    )


def vote_events(
    raw: DataFrame,
    ties: str = "peers",
    on_miss: str = "blank",
    fields: Sequence[ContextField] = profile.CONTEXT_FIELDS,
) -> DataFrame:
    """Vote events of raw events: the nine vote messages, each with its
    carried context and vote number."""
    tasks = tasks_for(raw)
    prepared = cluster_by_second(prepare_lines(raw, fields, on_miss), tasks)
    return number_votes(prepared, tasks, ties, fields)


def complete_votes(vote_events: DataFrame, tasks: int | None = None) -> DataFrame:
    """Vote events of votes holding exactly one CAST line.

    A vote here is (turno, uf, file, vote number), NULL a value, as in any
    struct. The CAST lines are counted per vote and joined back on it, both
    sides dealt to ``tasks`` tasks.
    """
    lines = vote_events.withColumn("_vote", F.struct("turno", "uf", FILE, "vote_local_id"))
    casts = deal(lines.where(fx.is_cast(F.col("operation"))).select("_vote"), tasks, "_vote")
    complete = casts.groupBy("_vote").count().where("count = 1")
    return deal(lines, tasks, "_vote").join(complete, "_vote", "left_semi").select(*vote_events.columns)


def number_by_opener(vote_events: DataFrame, tasks: int | None = None) -> DataFrame:
    """(file, line_no, voto_id): WAIT lines at or before each line's time in
    its section, NULL before the first; an abandoned attempt gets its own
    number.

    A section pools its files. The count is a two-level scan like vote
    numbering: WAIT counts per (section, second), a running sum over seconds,
    joined back on (section, second), each dealt to ``tasks`` tasks. A NULL in
    a section is a value, as in any struct.
    """
    lines = vote_events.select(
        F.struct("turno", "uf", "zona", "secao").alias("_section"),
        FILE,
        "line_no",
        time_key(F.col("datetime")).alias(TIME_KEY),
        fx.is_wait(F.col("operation")).cast("int").alias("_wait"),
    )
    lines = deal(lines, tasks, "_section", TIME_KEY)
    per_second = lines.groupBy("_section", TIME_KEY).agg(F.sum("_wait").alias("_sec_wait"))
    upto = (
        Window.partitionBy("_section")
        .orderBy(TIME_KEY)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    prefix = deal(per_second, tasks, "_section").select("_section", TIME_KEY, F.sum("_sec_wait").over(upto).alias("_cum"))
    return lines.join(prefix, ["_section", TIME_KEY]).select(
        FILE,
        "line_no",
        F.when(F.col("_cum") > 0, F.col("_cum")).cast("bigint").alias("voto_id"),
    )
