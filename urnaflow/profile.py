"""Election vocabulary of the voting-machine logs.

Everything the jobs key on is text written by the machines, so the exact
messages, guard words and value patterns live here, in one place, and the
operators take them as arguments.
"""

from __future__ import annotations

from dataclasses import dataclass

# Vote messages, in the order a voter meets them.
WAIT = "Aguardando digitação do título"
TYPED = "Título digitado pelo mesário"
TRY_MESSAGES = (
    "Solicita digital. Tentativa [1] de [4]",
    "Solicita digital. Tentativa [2] de [4]",
    "Solicita digital. Tentativa [3] de [4]",
    "Solicita digital. Tentativa [4] de [4]",
)
MANUAL = "Solicitação de dado pessoal do eleitor para habilitação manual"
ENABLED = "Eleitor foi habilitado"
CAST = "O voto do eleitor foi computado"

VOTE_MESSAGES = (WAIT, TYPED, *TRY_MESSAGES, MANUAL, ENABLED, CAST)

# Phase of each vote message: ID entry, identification, voting.
PHASES = (
    ("DIGITACAO", (WAIT, TYPED)),
    ("BIOMETRIA", (*TRY_MESSAGES, MANUAL, ENABLED)),
    ("VOTO", (CAST,)),
)

# Fingerprint attempts are the messages starting with this prefix (the four
# tries and the manual request).
ATTEMPT_PREFIX = "Solicita"

# Applications whose lines carry votes and polling-place context.
VOTE_APPS = ("VOTA", "GAP")
CONTEXT_APP = "GAP"
ERROR_LEVELS = ("ERRO", "ALERTA")


@dataclass(frozen=True)
class ContextField:
    """A polling-place value announced by a log line.

    A line names the field when its message contains ``guard``; the value is
    group 1 of ``pattern``.
    """

    name: str
    guard: str
    pattern: str


# Context as carried through a log by the vote-events job: field, guard word,
# value pattern.
CONTEXT_FIELDS = (
    ContextField("modelo_urna", "Modelo de Urna", "Modelo de Urna: (.*)"),
    ContextField("municipio", "Município", "Município: ([0-9]+)"),
    ContextField("zona", "Zona", "Zona Eleitoral: ([0-9]+)"),
    ContextField("secao", "Seção Eleitoral", "Seção Eleitoral: ([0-9]+)"),
    ContextField("turno", "Turno", "Turno da UE: ([0-9]+)"),
)

# Fields whose blank value is stored as NULL, as a partitioned write does.
BLANK_AS_NULL_FIELDS = ("turno", "zona")

# Context as read once per file from its early lines: field, guard word,
# value pattern.
FILE_CONTEXT_FIELDS = (
    ContextField("modelo_urna", "Modelo de Urna", "Modelo de Urna: (.*)"),
    ContextField("municipio", "Município", "Município: (.*)"),
    ContextField("zona", "Zona", "Zona Eleitoral: (.*)"),
    ContextField("secao", "Seção", "Seção Eleitoral: (.*)"),
    ContextField("turno", "Turno da UE", "Turno da UE: (.*)"),
)

# A line is a file-context line when its message holds any of these words.
FILE_CONTEXT_WORDS = ("Modelo de Urna", "Turno da UE", "Título", "Município", "Zona", "Seção")

# File-context lines are those written after this local time (start of round 1).
FILE_CONTEXT_AFTER = "2022-10-02 00:00:00"

# Close of each round (17:00 local, 20:00 UTC), keyed by the folder's round.
ROUND_CLOSE_UTC = {"1": "2022-10-02 20:00:00", "2": "2022-10-30 20:00:00"}

# Log line text format.
LOG_TIME_FORMAT = "dd/MM/yyyy HH:mm:ss"
LOG_FIELDS = (
    "datetime",
    "operation_label",
    "some_id",
    "operation_label_2",
    "operation",
    "operation_id",
)
