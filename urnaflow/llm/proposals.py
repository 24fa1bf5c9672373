"""Spans of a text that labelers propose as personal data without a fixed pattern.

Each kind has a gazetteer, words of context and a shape. Any of them can propose a
span: the value after a word such as "password", a known given name with what
follows it, a street with its number, a number after "passport". All of them then
vote on it (0 no, 1 abstains, 2 yes). English, German, French and Spanish wording
is known.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

#: First and last position of a span, and the votes of shape, gazetteer and context.
Proposal = tuple[int, int, tuple[int, int, int]]

PASSWORD_WORDS = ("password", "passwd", "passphrase", "passcode", "passwort", "kennwort", "contraseña", "mot de passe", "pwd")
KEY_WORDS = ("secret", "token", "api key", "api_key", "api-key", "apikey", "access key", "access_key", "credential", "pin")
ANNOUNCED = re.compile(
    rf"(?<![^\W_])(?:(?P<password>{'|'.join(PASSWORD_WORDS)})|{'|'.join(KEY_WORDS)})s?\b[\"'`]?"
    r"(?:\s{0,3}(?P<sign>[:=]+>?)\s{0,3}|\s{1,3}(?P<verb>is|ist|es|est)\b\s{0,3}:?\s{0,3}|\s{1,3})"
    r"(?:\"(?P<double>[^\"\n]+)\"|'(?P<single>[^'\n]+)'|`(?P<back>[^`\n]+)`|(?P<bare>(?:(?!&\w+=|[<\"])\S)+))",
    re.IGNORECASE,
)

#: What stands after "password:" in forms and manuals.
NO_VALUES = frozenset("required optional none null true false yes no enter your the a an string text hidden forgot reset change".split())

WORD = r"[A-ZÀ-ÖØ-Þ][^\W\d_]*+(?:['’-][^\W\d_]++)*+"
PARTICLES = r"(?:(?:de|del|la|van|von|der|den|du|di|da) ){0,3}"
CAPITALISED = re.compile(rf"\b{WORD}(?: (?:[A-Z]\. )?{PARTICLES}{WORD})+")
INTRODUCED = re.compile(
    r"\b(?:(?:Mr|Mrs|Ms|Miss|Dr|Prof|Herrn?|Frau|Señora?|Sra?|Monsieur|Madame|Mme)\b\.?"
    r"|(?i:my name is|name ?[:=]|signed[:,]?|me llamo|mi nombre es|nombre ?:|je m['’]appelle|nom ?:|mein name ist|ich heiße))"
    rf"[ ]{{1,3}}(?P<name>{WORD}(?: (?:[A-Z]\. )?{PARTICLES}{WORD}){{0,2}})"
)
GIVEN_NAMES = frozenset(
    """Adam Ahmed Alan Albert Alejandro Alexander Alice Amanda Amélie Ana Andrea Andreas Andrew Angela Anita Anna Anne Anthony
    Antoine Antonio Barbara Beatriz Benjamin Bernard Birgit Brian Camille Carla Carlos Carmen Carol Caroline Catherine Charles
    Charlotte Christian Christine Christopher Claire Claudia Cristina Daniel David Deborah Dennis Diana Diego Dieter Donald Dorothy
    Edward Elena Elisabeth Elizabeth Emily Emma Eric Erik Eva Fatima Felix Fernando Florian François Françoise Frank Franz Friedrich
    Gabriel George Gisela Günter Hannah Hans Heather Heinrich Helen Helga Henry Ingrid Isabel Isabelle Jacques James Janet Javier Jean
    Jennifer Jessica Joan Johann Johannes John Jonathan Jorge Joseph José João Juan Julia Julien Jürgen Karen Karin Karl Katharina
    Kevin Klaus Laura Lars Léa Linda Lisa Louis Louise Lucas Lucía Luis Lukas Manuel Marcel Margaret Maria Marie Mario Martin Mary
    María Matthew Matthias Michael Michel Miguel Mohamed Mohammed Monika Nancy Nathalie Nicolas Nicole Olivier Oliver Pablo Patricia
    Patrick Paul Paulo Pedro Peter Philippe Pierre Rachel Rafael Raúl Rebecca Renate Richard Robert Roberto Ruth Sabine Samuel Sandra
    Sarah Sebastian Sergio Sofia Sofía Sophie Stefan Stephen Steven Susan Susanne Sylvie Teresa Thomas Timothy Ursula Ute Uwe
    Véronique Victoria Wilhelm William Wolfgang Yves""".split()
)

STREETS = re.compile(
    rf"\b[0-9]{{1,5}}[A-Za-z]? (?:{WORD} ){{1,4}}?(?:Street|St|Road|Rd|Avenue|Ave|Lane|Ln|Drive|Boulevard|Blvd|Court|Square|Terrace|Way|Place)\b"
    rf"|\b[0-9]{{1,4}}(?: bis| ter)?,? (?:rue|avenue|boulevard|place|chemin|allée|impasse|quai) (?:(?:de|du|des|la|le|les) |[ld]['’]){{0,3}}{WORD}(?: {WORD}){{0,3}}"
    rf"|\b(?:Calle|Avenida|Avda\.|Plaza|Paseo|Rua) (?:(?:de|del|la|las|los|da|do) ){{0,3}}{WORD}(?: {WORD}){{0,3}},? (?:n[º°.] ?)?[0-9]{{1,4}}\b"
    r"|\b[A-ZÄÖÜ][^\W\d_]*(?:straße|strasse|str\.|weg|platz|allee|gasse) [0-9]{1,4}[a-z]?\b"
)
TOWN = re.compile(rf"\.?,? (?:(?:{WORD} ?){{1,3}},? (?:[A-Z]{{2}} )?[0-9]{{5}}(?:-[0-9]{{4}})?\b|[0-9]{{4,5}} {WORD}(?: {WORD}){{0,2}})")
ADDRESS_WORDS = re.compile(r"\b(?:address|lives?|living|resid(?:es|ing|ence)|adresse|anschrift|wohn(?:t|haft)|dirección|domicilio|habite|vive)\b", re.IGNORECASE)
ADDRESS_LINE = re.compile(r"\b(?:address|adresse|anschrift|dirección|domicilio)\s{0,2}:\s{0,2}(?P<line>(?:(?!(?<=\w{4})\.\s)[^\n;|]){5,120})", re.IGNORECASE)

NUMBERED = re.compile(
    r"(?<![\w.-])(?:(?P<us>(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)[0-9]{4})|(?P<es>[0-9XYZ][0-9]{7}-?[A-Z])"
    r"|(?P<br>[0-9]{3}\.[0-9]{3}\.[0-9]{3}-[0-9]{2})|(?P<uk>[A-CEGHJ-PR-TW-Z]{2} ?[0-9]{2} ?[0-9]{2} ?[0-9]{2} ?[A-D])"
    r"|(?P<fr>[12] ?[0-9]{2} ?(?:0[1-9]|1[0-2]) ?[0-9]{2} ?[0-9]{3} ?[0-9]{3} ?[0-9]{2}))(?![\w-])"
)
ID_WORDS = (
    r"ssn|social security|national id|national insurance|identity card|identity number|passport|pasaporte|passeport|reisepass|dni|nif|cpf"
    r"|steuer-?id|personalausweis|sécurité sociale"
)
ID_BEFORE = re.compile(rf"\b(?:{ID_WORDS})\b", re.IGNORECASE)
ID_VALUE = re.compile(
    rf"\b(?:{ID_WORDS})\b(?: ?(?:number|no\.?|nr\.?|nummer|número|numéro))?(?:\s?[:=#]\s?|\s(?:is|ist|es|est)\s|\s)(?P<value>[A-Z]{{0,3}}[0-9](?:[ .-]?[A-Z0-9]){{5,17}})(?!\w)",
    re.IGNORECASE,
)

#: Words without which the slower expressions can't match; texts are searched for them first.
PASSWORD_SIGNS = (*PASSWORD_WORDS, *(word for word in KEY_WORDS if word != "pin"), "pin ", "pin:", "pin=", "pins ", 'pin"', "pin'")
TITLES = ("Mr", "Ms", "Miss", "Dr", "Prof", "Herr", "Frau", "Señor", "Sr", "Monsieur", "Madame", "Mme")
INTRODUCTIONS = ("name", "signed", "me llamo", "nombre", "appelle", "nom :", "nom:", "ich heiße")
STREET_WORDS = (
    *("street", " st", "road", " rd", " ave", " lane", " ln", "drive", "boul", "blvd", "court", "square", "terrace", " way", "place"),
    *(" rue ", "chemin ", "allée ", "impasse ", "quai ", "calle ", "avda.", "plaza ", "paseo ", "rua "),
    *("straße ", "strasse ", "str. ", "weg ", "platz ", "allee ", "gasse "),
)
ID_SIGNS = tuple(word.replace("-?id", "") for word in ID_WORDS.split("|"))
ANY_DIGIT = re.compile(r"[0-9]")
SIX_DIGITS = re.compile(r"[0-9](?:[ .-]?[0-9]){5}")

#: Characters before a span in which words of context are looked for.
CONTEXT = 32


def _kinds_of_signs(value: str) -> int:
    return any(map(str.isalpha, value)) + any(map(str.isdigit, value)) + any(not x.isalnum() and not x.isspace() for x in value)


def passwords(text: str, lowered: str) -> Iterator[Proposal]:
    """Values after words that announce a password or a key."""
    if not any(word in lowered for word in PASSWORD_SIGNS):
        return
    for match in ANNOUNCED.finditer(text):
        group = next(name for name in ("double", "single", "back", "bare") if match[name] is not None)
        value = match[group].rstrip(".,;:)]}'`") if group == "bare" else match[group]
        mixed = _kinds_of_signs(value) > 1 and any(map(str.isdigit, value)) or (match["sign"] and _kinds_of_signs(value) > 1)
        announced = match["sign"] or match["verb"]
        plain = value.lower() in NO_VALUES or not (match["password"] or mixed or value.isdigit())
        if len(value) < 4 or plain or not (announced or mixed and value.isalnum()):
            continue
        shape = 2 if mixed else 1 if value.isdigit() else 0
        context = 2 if match["sign"] else 1 if mixed or value.isdigit() else 0
        yield match.start(group), match.start(group) + len(value), (shape, 2, context)


def names(text: str, lowered: str) -> Iterator[Proposal]:
    """Names of people after a title or an introduction, and from a known given name on."""
    introduced = any(word in text for word in TITLES) or any(word in lowered for word in INTRODUCTIONS)
    for match in INTRODUCED.finditer(text) if introduced else ():
        words = match["name"].split()
        yield *match.span("name"), (2 if len(words) > 1 else 1, 2 if words[0] in GIVEN_NAMES else 1, 2)
    for match in CAPITALISED.finditer(text):
        words = match[0].split(" ")
        for k, word in enumerate(words[:-1]):
            if word in GIVEN_NAMES and (not k or words[k - 1] not in ("San", "Santa", "Saint", "Sankt")):
                last = next((n for n in range(k + 1, len(words)) if words[n][0].isupper() and words[n][-1] != "." and words[n] not in GIVEN_NAMES), len(words) - 1)
                first = match.start() + sum(map(len, words[:k])) + k
                yield first, first + len(" ".join(words[k : last + 1])), (2, 2, 1)
                break


def addresses(text: str, lowered: str) -> Iterator[Proposal]:
    """Streets with a number, with the town where it follows, and lines that are called an address."""
    if not ANY_DIGIT.search(text):
        return
    for match in STREETS.finditer(text) if any(word in lowered for word in STREET_WORDS) else ():
        town = TOWN.match(text, match.end())
        context = 2 if ADDRESS_WORDS.search(text, max(0, match.start() - CONTEXT), match.start()) else 1
        yield match.start(), (town or match).end(), (2 if town else 1, 2, context)
    if any(word in lowered for word in ("address", "adresse", "anschrift", "dirección", "domicilio")):
        for match in ADDRESS_LINE.finditer(text):
            line = match["line"].rstrip(" .,")
            if any(map(str.isdigit, line)) and sum(map(str.isalpha, line)) > 4 and " " in line and "://" not in line:
                yield match.start("line"), match.start("line") + len(line), (1, 1, 2)


def _is_valid(kind: str, value: str) -> bool:
    """Whether the check digits or letter of an identity number are right, where its kind has any."""
    plain = re.sub(r"[ .-]", "", value)
    if kind == "es":
        return "TRWAGMYFPDXBNJZSQVHLCKE"[int(plain[:-1].translate(str.maketrans("XYZ", "012"))) % 23] == plain[-1]
    if kind == "fr":
        return 97 - int(plain[:13]) % 97 == int(plain[13:])
    if kind == "br":
        sums = (sum((size + 1 - k) * int(plain[k]) for k in range(size)) * 10 % 11 % 10 for size in (9, 10))
        return len(set(plain)) > 1 and [int(x) for x in plain[9:]] == list(sums)
    return True


def identity_numbers(text: str, lowered: str) -> Iterator[Proposal]:
    """National identity numbers by their form, and numbers that are called one."""
    for match in NUMBERED.finditer(text) if SIX_DIGITS.search(text) else ():
        if _is_valid(match.lastgroup, match[0]):
            named = ID_BEFORE.search(text, max(0, match.start() - CONTEXT), match.start())
            yield *match.span(), (2, 2 if named else 1, 1)
    named = ANY_DIGIT.search(text) and any(word in lowered for word in ID_SIGNS)
    for match in ID_VALUE.finditer(text) if named else ():
        if sum(map(str.isdigit, match["value"])) > 4:
            yield *match.span("value"), (1, 2, 1)


#: What is proposed, by kind; spans of earlier kinds go before those of later ones that overlap them.
LABELERS = {"secret": passwords, "identity": identity_numbers, "address": addresses, "name": names}
