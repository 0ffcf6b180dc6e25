"""Replace personal data by stand-ins of the same kind.

E-mail addresses, phone numbers, payment cards, IP addresses and names are found by patterns. A keyed
permutation turns each entity into its stand-in: letters into letters and digits into digits, so that the
format, the script and the rough sound stay. Two mentions of one person stay one person, two entities never share a
stand-in, and none keeps its own. This follows from the entity and the key alone: no text meets another one, and
it holds however many numbers of one length a corpus uses. A card keeps its check digit valid, a given name its gender.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vigia.llm.given_names import GIVEN_NAMES
from vigia.llm.shared import bound
from vigia.sources.tables import read_table

#: Default key of the released corpus; another key gives unrelated stand-ins.
RELEASE_KEY = "corpus-release"
TITLES = ("Mr", "Mrs", "Ms", "Dr", "Prof", "Herr", "Frau", "Señor", "Señora", "Madame", "Monsieur")
#: Words that often start a sentence and are no surnames.
NOT_SURNAMES = """The This That These Those And But Or If In On At Of For To From With Is Was Are Has Had He She It We You They
Der Die Das Den Dem Und Oder Aber Ist War Hat Ein Eine Wir Sie Er Es Ich Im Am Les Un Une Et Mais Est Il Elle Des El Los Las Una
Pero Que Con Por Para Su И В На Не Он Она Они Но Это""".split()


def _one_of(words: list[str]) -> str:
    """A pattern for any of the words that reads each letter once, however many words there are."""
    tails: dict[str, list[str]] = {}
    for word in filter(None, words):
        tails.setdefault(word[0], []).append(word[1:])
    found = "|".join(first + _one_of(rest) for first, rest in tails.items())
    return f"(?:{found}){'?' if '' in words else ''}" if found else ""


_GIVEN = _one_of([n for row in GIVEN_NAMES for n in row])
_OCTET = r"(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)"
#: Stays in front of a surname: "von Weber", "de la Cruz".
_PARTICLE = r"(?:(?:[Vv][ao]n|[Dd]el?|[Dd][iu]|L[ea])(?: (?:de[rnm]|[Ll]a|[Ll]os|[Ll]as))? )?"
_PART = r"(?:\p{Lu}['’])?(?:\p{Lu}\p{Ll}+)+"
_SURNAME = rf"(?!{_one_of(NOT_SURNAMES)}(?!\p{{L}})){_PART}(?:-{_PART})*+(?!\p{{L}})"
#: Numbers as written within a country: French pairs, an area code with 0, Spanish groups, or any number after a word for it.
_NATIONAL = (r"0[1-9](?<pair>[ .-]?)\d\d(?:\k<pair>\d\d){3}|0[1-9]\d{9}|(?:\(0\d{1,4}\) ?|0\d{1,4}(?: ?[/-] ?| ))"
             r"(?:\d{5,8}|\d{3,4}[ -]\d{3,5}|\d\d(?<gap>[ -])\d\d\k<gap>\d\d(?:\k<gap>\d\d)?)"
             r"|[6-9]\d\d(?:(?! \d{3} 000)(?<space>[ -])\d{3}\k<space>\d{3}|(?: \d\d){3})|9\d \d{3} \d\d \d\d"
             r"|(?<=(?:[Tt][eé]l|[Tt]elefon|[Tt]eléfono|[Tt]éléphone|[Pp]hone|[Mm]óvil|[Mm]obile?|[Ff]ax)[.:]{0,2} )\d[\d /.-]{5,14}\d")
#: Digits of a card as printed: unbroken or in fixed groups. No card starts with 19 or 20, so a year before one is left out.
_CARD = (r"\d{13,19}|(?!(?:19|20)\d\d(?:[ -]\d{4}){4}(?![ -]?\d))\d{4}(?:[ -]\d{4}){3}(?:[ -]\d{1,3})?"
         r"|\d{4}[ -](?:\d{6}[ -]\d{4,5}|\d{5}[ -]\d{6}|\d{4}[ -]\d{4}[ -]\d{1,3}|\d{4}[ -]\d{5}|\d{3}[ -]\d{3}[ -]\d{3})"
         r"|\d{6}[ -]\d{7,13}|\d{8}[ -]\d{8}|\d\d(?:[ -]\d\d){7}")
_HEX = "[0-9A-Fa-f]{1,4}"
PATTERNS = {
    "email": r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+",
    "ip": rf"(?<![\d.])(?:{_OCTET}\.){{3}}{_OCTET}(?!\d|\.\d)",
    "ip6": rf"(?=[0-9A-Fa-f]{{1,4}}:)(?<![\w:])(?:(?:{_HEX}:){{7}}{_HEX}|(?=[A-Fa-f:]*\d)(?:{_HEX}:){{2,6}}(?::{_HEX}){{1,5}})(?![\w:])",
    "number": r"(?<![\d-])\d{3}-\d\d-\d{4}(?![\d-])",
    "card": rf"(?<!\d)(?:{_CARD})(?!\d)",
    "phone": r"(?=[+(\d])(?<![\w+])(?:\+\d{1,3}(?:[ .-]\d(?=[ .-]))?(?:[ .-]?(?:\(\d{1,4}\)|\d{2,4})){2,5}|(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}|" + _NATIONAL + r")(?!\d)",
    "given": rf"(?=\p{{Lu}})(?<!\p{{L}}){_GIVEN}(?= {_PARTICLE}{_SURNAME})",
    "surname": rf"(?=\p{{Lu}})(?<= )(?<=(?<!\p{{L}})(?:{_GIVEN}|(?:{'|'.join(TITLES)})\.?) {_PARTICLE}){_SURNAME}",
}
ANY = "|".join(PATTERNS.values())
#: Characters that stand in for each other.
ALPHABETS = (
    "0123456789", "aeiou", "bcdfghjklmnpqrstvwxyz", "AEIOU", "BCDFGHJKLMNPQRSTVWXYZ", "áéíóúàèìòùâêîôûäöü", "ÁÉÍÓÚÀÈÌÒÙÂÊÎÔÛÄÖÜ",
    "аеиоуыэюя", "бвгджзйклмнпрстфхцчшщ", "АЕИОУЭЮЯ", "БВГДЖЗКЛМНПРСТФХЦЧШЩ",
)
#: Rounds of the permutation: backwards, one step on, and forwards again. Whatever the rounds do, the step between them
#: leaves nothing in its place.
_ROUNDS = (-4, -3, -2, -1, 0, 1, 2, 3, 4)


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with the value computed once."""
    return F.transform(F.array(value), use)[0]


def _letters(text: Column) -> Column:
    return F.split(text, "")


def _digits(text: Column) -> Column:
    return F.regexp_replace(text, r"\D", "")


def _kind(mention: Column) -> Column:
    digits = F.length(_digits(mention))
    given = mention.isin([n for row in GIVEN_NAMES for n in row])
    return (F.when(mention.contains("@"), "email").when(mention.rlike(rf"^(?:{PATTERNS['ip']})$"), "ip")
            .when(mention.contains(":"), "ip6")
            .when(digits == 0, F.when(given, "given").otherwise("surname"))
            .when(~mention.startswith("+") & (digits >= 13), "card").otherwise("phone"))


def _core(mention: Column, kind: Column) -> Column:
    """What all mentions of one entity have in common: an address in lower case, and a phone's last ten digits
    without the country code or the 0 that stands for it."""
    national = F.regexp_replace(mention, r"^\+(?:3[0-469]|4[013-9])(?:\D*\(0\))?|^\(?0", "")
    return (F.when(kind == "card", _digits(mention)).when(kind == "phone", F.right(_digits(national), F.lit(10)))
            .when(kind.isin("email", "ip6"), F.lower(mention)).otherwise(mention))


def _luhn(digits: Column) -> Column:
    """The checksum of a digit string, from 0 to 9."""
    def worth(d, i):
        doubled = d.cast("int") * F.when(i % 2 == 1, 2).otherwise(1)
        return doubled - F.when(doubled > 9, 9).otherwise(0)
    values = F.transform(F.reverse(_letters(digits)), worth)
    return F.aggregate(values, F.lit(0), lambda a, b: a + b) % 10


def _moved(char: Column, by: Column, alphabets: tuple[str, ...] = ALPHABETS) -> Column:
    """The character ``by`` places further in its alphabet; others stay."""
    out = F.when(F.lit(False), char)
    for letters in alphabets:
        at = F.position(char, F.lit(letters))
        out = out.when(at > 0, F.substr(F.lit(letters), F.pmod(at - 1 + by, F.lit(len(letters))) + 1, F.lit(1)))
    return out.otherwise(char)


def _permuted(parts: Column, tag: Column, move: Callable[[Column, Column], Column]) -> Column:
    """A keyed permutation of all lists of ``parts`` of one shape, without fixed points.

    A Feistel network: in each round, one half is moved by amounts drawn from a digest of the other half.
    """
    middle = F.floor(F.size(parts) / 2).cast("int")
    halves = F.struct(F.slice(parts, F.lit(1), middle).alias("left"), F.slice(parts, middle + 1, F.size(parts)).alias("right"))

    def turn(state: Column, number: Column) -> Column:
        back = number < 0
        fixed, half = F.when(back, state["left"]).otherwise(state["right"]), F.when(back, state["right"]).otherwise(state["left"])
        digest = F.sha2(F.concat_ws("|", tag, F.abs(number).cast("string"), F.array_join(fixed, ".")), 256)

        def amount(drawn: Column, i: Column) -> Column:
            return (F.conv(F.substr(drawn, (i * 4) % 64 + 1, F.lit(4)), 16, 10).cast("int") + i) * F.signum(number).cast("int")

        new = _let(digest, lambda drawn: F.transform(half, lambda c, i: move(c, amount(drawn, i))))
        step = F.struct(*[F.transform(state[side], lambda c: move(c, F.lit(1))).alias(side) for side in ("left", "right")])
        return (F.when(number == 0, step).when(back, F.struct(new.alias("left"), fixed.alias("right")))
                .otherwise(F.struct(fixed.alias("left"), new.alias("right"))))

    return F.aggregate(F.array(*map(F.lit, _ROUNDS)), halves, turn, lambda s: F.concat(s["left"], s["right"]))


def stand_in(kind: Column, core: Column, key: str) -> Column:
    """The stand-in of an entity. Different entities of one kind have different ones, and none is its own."""
    first, inner = F.left(core, F.lit(1)), F.substr(core, F.lit(2))
    inner = F.when(kind == "card", F.left(inner, F.length(inner) - 1)).otherwise(inner)
    tag = F.concat_ws("|", F.lit(key), kind)
    number = F.concat(first, F.array_join(_permuted(_letters(inner), F.concat_ws("|", tag, first), _moved), ""))
    # The last digit of a card makes up for what the others changed in its checksum.
    card = _let(number, lambda n: F.concat(n, ((20 + _luhn(core) - _luhn(F.concat(n, F.lit("0")))) % 10).cast("string")))
    ip = F.array_join(_permuted(F.split(core, r"\."), tag, lambda c, by: F.pmod(c.cast("int") + by, F.lit(256)).cast("string")), ".")
    ip6 = F.array_join(_permuted(_letters(core), tag, lambda c, by: _moved(c, by, ("0123456789abcdef",))), "")
    word = F.array_join(_permuted(_letters(core), tag, _moved), "")
    # No address below the top-level domain "example" belongs to anyone.
    return (F.when(kind == "card", card).when(kind == "phone", number).when(kind == "ip", ip).when(kind == "ip6", ip6)
            .when(kind == "email", F.concat(word, F.lit(".example"))).otherwise(word))


def _given(mention: Column, key: str) -> Column:
    """Another given name of the same script and gender: each row of names is turned by a keyed step."""
    pairs = []
    for row in GIVEN_NAMES:
        step = 1 + zlib.crc32(f"{key}{row[0]}".encode()) % (len(row) - 1)
        pairs += [F.lit(x) for i, name in enumerate(row) for x in (name, row[(i + step) % len(row)])]
    return F.create_map(*pairs)[mention]


def _render(mention: Column, kind: Column, fake: Column) -> Column:
    """The stand-in in the format of the mention: its last digits replaced one by one, or its case kept."""
    kept = F.length(_digits(mention)) - F.length(fake)

    def put(acc, c):
        digit = c.rlike("[0-9]")
        new = F.when(digit & (acc["n"] >= kept), F.substr(fake, acc["n"] - kept + 1, F.lit(1))).otherwise(c)
        return F.struct(F.concat(acc["text"], new).alias("text"), (acc["n"] + digit.cast("int")).alias("n"))

    zero = F.struct(F.lit("").alias("text"), F.lit(0).alias("n"))
    return (F.when(kind.isin("card", "phone"), F.aggregate(_letters(mention), zero, put)["text"])
            .when((kind == "email") & (F.upper(mention) == mention), F.upper(fake)).otherwise(fake))


def _put(pieces: Column, new: Column) -> Column:
    """The pieces of a text with the new strings between them."""
    return F.array_join(F.zip_with(pieces, F.concat(new, F.array(F.lit(""))), lambda a, b: F.concat(a, b)), "")


def replace_personal_data(docs: DataFrame, key: str, text_col: str = "text") -> DataFrame:
    """``docs`` with all personal data in ``text_col`` replaced, and ``n_replaced``, the mentions per row.

    The same ``key`` gives an entity the same stand-in in every text; without it they cannot be traced back.
    Null texts stay null, texts without personal data and all other columns stay as they are, repeated
    rows stay repeated. A column named ``n_replaced`` is overwritten.
    """
    docs = docs.drop("n_replaced")
    # Numbered names, which no helper column can clash with.
    own = [f"column{i}" for i in range(len(docs.columns))]
    rows, text = docs.toDF(*own), F.col(own[docs.columns.index(text_col)])
    rows = bound(rows, found=F.regexp_extract_all(text, F.lit(ANY), F.lit(0)))
    rows = bound(rows, named=F.transform("found", lambda m: F.struct(m.alias("mention"), _kind(m).alias("kind"))))
    rows = bound(rows, new=F.transform("named", lambda m: F.when(m["kind"] == "given", _given(m["mention"], key)).otherwise(
        _render(m["mention"], m["kind"], stand_in(m["kind"], _core(m["mention"], m["kind"]), key)))))
    some = F.coalesce(F.size("found"), F.lit(0)) > 0
    pairs = F.filter(F.arrays_zip("named", "new"), lambda p: p["named"]["kind"] == "surname")
    rows = bound(rows, replaced=F.when(some, _put(F.split(text, ANY, -1), F.col("new"))).otherwise(text), names=F.array_distinct(
        F.transform(pairs, lambda p: F.struct(p["named"]["mention"].alias("mention"), p["new"].alias("new")))))
    # Surnames also stand alone later in a text; of two that start alike the longer one is tried first.
    bare = F.concat(F.lit(r"(?<!\p{L})(?:"), F.array_join(F.sort_array("names", False)["mention"], "|"), F.lit(r")(?!\p{L})"))
    rows = bound(rows, bare=F.when(F.size("names") > 0, bare))
    rows = bound(rows, again=F.when(F.col("bare").isNotNull(), F.regexp_extract_all("replaced", F.col("bare"), F.lit(0))))
    later = F.transform("again", lambda m: F.element_at(F.map_from_entries("names"), m))
    final = F.when(F.size("again") > 0, _put(F.split("replaced", F.col("bare"), -1), later)).otherwise(F.col("replaced"))
    count = sum(F.greatest(F.coalesce(F.size(c), F.lit(0)), F.lit(0)) for c in ("found", "again"))
    return rows.select(*[(final if c == text_col else F.col(held)).alias(c) for held, c in zip(own, docs.columns, strict=True)],
                       count.cast("long").alias("n_replaced"))


def document_pseudonyms(spark: SparkSession, root: str, key: str = RELEASE_KEY) -> DataFrame:
    """Every document with its personal data replaced."""
    return replace_personal_data(read_table(spark, root, "documents").select("doc_id", "text"), key)
