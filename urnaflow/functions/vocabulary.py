"""Column expressions over the election vocabulary: context values, phases,
vote-message tests."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from urnaflow import profile
from urnaflow.profile import ContextField


def own_context_value(message: Column, field: ContextField, on_miss: str = "blank") -> Column:
    """The value a line announces for ``field`` itself, NULL if it names none.

    A message containing the guard word names the field. Its value is group 1
    of the pattern. When the pattern does not match, ``on_miss="blank"`` gives
    '' (which replaces a value carried from earlier lines) and
    ``on_miss="skip"`` gives NULL (which keeps it).
    """
    if on_miss not in ("blank", "skip"):
        raise ValueError(f"on_miss must be 'blank' or 'skip', not {on_miss!r}")
    value = F.regexp_extract(message, field.pattern, 1)
    names_field = message.contains(field.guard)
    if on_miss == "skip":
        names_field = names_field & message.rlike(field.pattern)
    return F.when(names_field, value)


def names_any_context(message: Column, fields=profile.CONTEXT_FIELDS) -> Column:
    """True when the message contains any field's guard word."""
    cond = F.lit(False)
    for field in fields:
        cond = cond | message.contains(field.guard)
    return cond


def is_vote_message(message: Column) -> Column:
    return message.isin(*profile.VOTE_MESSAGES)


def is_cast(message: Column) -> Column:
    return message == profile.CAST


def is_wait(message: Column) -> Column:
    return message == profile.WAIT


def phase_of(message: Column) -> Column:
    """Name of the phase that a vote message belongs to, 'OTHER' for any other text."""
    named = {text: name for name, texts in profile.PHASES for text in texts}
    lookup = F.create_map(*[F.lit(part) for pair in named.items() for part in pair])
    return F.coalesce(F.try_element_at(lookup, message), F.lit("OTHER"))


def is_attempt(message: Column) -> Column:
    """A fingerprint attempt: a message starting with the attempt prefix."""
    return message.startswith(profile.ATTEMPT_PREFIX)
