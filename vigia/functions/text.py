"""Column expressions for post text: cleaning, accent folding, lexicon matching and scores.

Everything here is a built-in Spark expression, so classification runs inside the JVM and never
ships rows to Python. One-word vocabulary terms are tested by membership of their spellings among
the words of the text (a hash-set test); phrases and patterns use regular expressions.

Character classes are spelled out because Java's ``\\w``, ``\\s`` and ``\\b`` are ASCII-only by default:
a word character is a Unicode letter, number or ``_``; white space is the Unicode white-space set.
"""

from __future__ import annotations

import functools
import unicodedata
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from vigia.functions.numeric import div_round, scaled

WORD = r"\p{L}\p{N}_"
SPACE = r"\t-\r\x1c-\x1f\x85\p{Z}"
NOT_WORD_BEFORE = rf"(?<![{WORD}])"
NOT_WORD_AFTER = rf"(?![{WORD}])"
PLURAL = "(?:es|s)?"
_LINK = rf"(?:http|www)[^{SPACE}]+"

_REGEX_SPECIAL = set("\\.[]{}()*+?^$|-&")


def quote_regex(s: str) -> str:
    """Escape a literal for a Java regular expression."""
    return "".join("\\" + c if c in _REGEX_SPECIAL else c for c in s)


def empty_strings() -> Column:
    return F.array().cast("array<string>")


def present(items: list[Column]) -> Column:
    """The non-null items, in order."""
    return F.array_compact(F.array(*items))


# ---------------------------------------------------------------------------------------------
# Cleaning and folding
# ---------------------------------------------------------------------------------------------

def clean_text(text: Column) -> Column:
    """Lower-case, drop URLs and mentions, unwrap hashtags, blank out symbols, collapse spaces.

    ``http``/``www`` plus every following non-space character is removed (no word boundary), ``@``
    plus a word run is removed (also inside e-mail addresses), ``#word`` becomes ``word``; any other
    character that is not a word character or white space becomes a space. Accents are kept.
    Null text is treated as ``''``.
    """
    t = F.lower(F.coalesce(text, F.lit("")))
    t = F.regexp_replace(t, _LINK, "")
    t = F.regexp_replace(t, rf"@[{WORD}]+", "")
    t = F.regexp_replace(t, rf"#([{WORD}]+)", "$1")
    t = F.regexp_replace(t, rf"[^{WORD}{SPACE}]", " ")
    t = F.regexp_replace(t, rf"[{SPACE}]+", " ")
    return F.trim(t)


def mentions(text: Column) -> Column:
    """The distinct accounts a text mentions: lower-cased word runs after an '@' that no word character precedes."""
    plain = F.regexp_replace(F.lower(F.coalesce(text, F.lit(""))), _LINK, "")
    return F.array_distinct(F.regexp_extract_all(plain, F.lit(rf"{NOT_WORD_BEFORE}@([{WORD}]+)"), F.lit(1)))


def _fold_char(c: str) -> str:
    return "".join(x for x in unicodedata.normalize("NFD", c) if unicodedata.category(x) != "Mn")


@functools.lru_cache(maxsize=1)
def fold_table() -> tuple[str, str]:
    """Characters whose canonical decomposition minus nonspacing marks is one other character.

    Built from the Unicode database: e.g. ``é -> e``, ``ñ -> n``, ``ǖ -> u``. Characters without a
    canonical decomposition (``ł``, ``ª``, ligatures) are absent and stay unchanged.
    """
    src, dst = [], []
    for cp in range(0x110000):
        if 0xD800 <= cp <= 0xDFFF:
            continue
        c = chr(cp)
        if unicodedata.decomposition(c) == "" or unicodedata.decomposition(c).startswith("<"):
            continue
        d = _fold_char(c)
        if d != c and len(d) == 1:
            src.append(c)
            dst.append(d)
    return "".join(src), "".join(dst)


# Precomposed Hangul syllables decompose by arithmetic (Unicode standard, section 3.12): the
# syllable index splits into a leading consonant, a vowel and an optional trailing consonant.
HANGUL_FIRST, HANGUL_LAST = 0xAC00, 0xD7A3
HANGUL_L_BASE, HANGUL_V_BASE, HANGUL_T_BASE = 0x1100, 0x1161, 0x11A7
HANGUL_V_COUNT, HANGUL_T_COUNT = 21, 28
HANGUL_SYLLABLE = "[가-힣]"


def _is_hangul_syllable(cp: int) -> bool:
    return HANGUL_FIRST <= cp <= HANGUL_LAST


@functools.lru_cache(maxsize=1)
def multi_fold_table() -> dict[str, str]:
    """Characters (other than Hangul syllables) that fold to two or more characters.

    A few dozen vowel signs and symbols, e.g. Tamil ``ௌ -> ொ ள``; characters that fold to nothing
    are nonspacing marks themselves and are dropped by the mark removal.
    """
    table = {}
    for cp in range(0x110000):
        if 0xD800 <= cp <= 0xDFFF or _is_hangul_syllable(cp):
            continue
        c = chr(cp)
        if unicodedata.decomposition(c) == "" or unicodedata.decomposition(c).startswith("<"):
            continue
        d = _fold_char(c)
        if d != c and len(d) > 1:
            table[c] = d
    return table


def _bmp_char(code_point: Column) -> Column:
    """The character of a code point below U+10000."""
    return F.decode(F.unhex(F.lpad(F.hex(code_point), 4, "0")), "UTF-16BE")


def _rare_class() -> str:
    """A regex class of the characters :func:`_decompose_rare` rewrites."""
    return "[" + "".join(quote_regex(c) for c in multi_fold_table()) + "가-힣]"


def _rare_test() -> str:
    """A regex finding a rare character; one range test rejects every other character first
    (a class of single characters is tested one by one)."""
    rare = [ord(c) for c in multi_fold_table()] + [HANGUL_FIRST, HANGUL_LAST]
    return f"(?=[{chr(min(rare))}-{chr(max(rare))}]){_rare_class()}"


def _decompose_rare(text: Column) -> Column:
    """Hangul syllables replaced by their conjoining jamo and multi-character foldings applied.

    The text is cut into single rare characters and runs of anything else (so surrogate pairs stay
    whole); each rare character is rewritten and the pieces are joined again.
    """
    rare = _rare_class()
    pieces = F.regexp_extract_all(text, F.lit(f"{rare}|[^{rare[1:]}+"), 0)
    table = F.create_map(*[F.lit(x) for kv in multi_fold_table().items() for x in kv])

    def piece(p: Column) -> Column:
        index = F.ascii(p) - F.lit(HANGUL_FIRST)
        per_lead = HANGUL_V_COUNT * HANGUL_T_COUNT
        lead = _bmp_char(F.floor(index / per_lead) + HANGUL_L_BASE)
        vowel = _bmp_char(F.floor((index % per_lead) / HANGUL_T_COUNT) + HANGUL_V_BASE)
        trail = index % HANGUL_T_COUNT
        tail = F.when(trail > 0, _bmp_char(trail + HANGUL_T_BASE)).otherwise(F.lit(""))
        syllable = F.concat(lead, vowel, tail)
        return F.when(p.rlike(f"^{HANGUL_SYLLABLE}$"), syllable).otherwise(
            F.coalesce(F.try_element_at(table, p), p))

    return F.array_join(F.transform(pieces, piece), "")


def fold_python(s: str) -> str:
    """The same folding for driver-side literals (vocabulary terms)."""
    return "".join(_fold_char(c) for c in s)


def fold_accents(text: Column) -> Column:
    """Canonical decomposition with nonspacing marks (Mn) removed, so ``ñ`` becomes ``n``.

    One-to-one foldings are a ``translate``; the rare characters that fold to several characters
    (Hangul syllables, a few vowel signs) are rewritten only on rows that contain them. ``text`` is
    read up to three times, so pass a column reference rather than a computed expression.
    """
    src, dst = fold_table()
    expanded = F.when(text.rlike(_rare_test()), _decompose_rare(text)).otherwise(text)
    return F.regexp_replace(F.translate(expanded, src, dst), r"\p{Mn}", "")


def normalize_term(term: str) -> str:
    """How a vocabulary term is compared: lower-cased and accent-folded."""
    return fold_python(term.lower())


# ---------------------------------------------------------------------------------------------
# Lexicon matching
# ---------------------------------------------------------------------------------------------

def term_pattern(term: str, plural: bool = True) -> str:
    body = quote_regex(normalize_term(term))
    return NOT_WORD_BEFORE + body + (PLURAL if plural else "") + NOT_WORD_AFTER


def any_term_pattern(terms: Sequence[str], plural: bool = True) -> str:
    body = "|".join(quote_regex(normalize_term(t)) for t in terms)
    return NOT_WORD_BEFORE + "(?:" + body + ")" + (PLURAL if plural else "") + NOT_WORD_AFTER


def match_terms(folded: Column, terms: Sequence[str]) -> Column:
    """Terms found in folded text as whole words or phrases with an optional ``s``/``es`` ending.

    Returns each matching term once, in list order and in the list's own spelling. A single
    alternation pre-check skips the per-term tests for the (usual) rows that match nothing.
    """
    if not terms:
        return empty_strings()
    per_term = present([F.when(folded.rlike(term_pattern(t)), F.lit(t)) for t in terms])
    return F.when(folded.rlike(any_term_pattern(terms)), per_term).otherwise(empty_strings())


def _is_word(term: str) -> bool:
    return all(ch.isalnum() or ch == "_" for ch in term)


def _variants(term: str, plural: bool) -> list[str]:
    base = normalize_term(term)
    return [base, base + "s", base + "es"] if plural else [base]


def _word_test(words: Column, folded: Column, terms: Sequence[str], plural: bool) -> Column:
    """True when any of ``terms`` occurs: one-word terms by membership of their spellings in
    ``words``, phrases by a bounded regular expression on ``folded``."""
    single = [t for t in terms if _is_word(normalize_term(t))]
    phrases = [t for t in terms if t not in single]
    test = F.lit(False)
    if single:
        spellings = list(dict.fromkeys(v for t in single for v in _variants(t, plural)))
        test = F.arrays_overlap(words, F.array(*[F.lit(v) for v in spellings]))
    if phrases:
        test = test | (_first_words_present(words, phrases) & has_any_term(folded, phrases, plural))
    return test


def _first_words_present(words: Column, phrases: Sequence[str]) -> Column:
    """A necessary condition for a phrase match: some phrase's first word is one of ``words``.

    Folded text is words and single spaces, so a phrase of words occurs only where its first word
    is a whole word. Phrases of other shapes give no condition.
    """
    firsts = []
    for phrase in phrases:
        parts = normalize_term(phrase).split(" ")
        if not all(part and _is_word(part) for part in parts):
            return F.lit(True)
        firsts.append(parts[0])
    return F.arrays_overlap(words, F.array(*[F.lit(w) for w in dict.fromkeys(firsts)]))


def match_terms_by_words(words: Column, folded: Column, terms: Sequence[str]) -> Column:
    """The same result as :func:`match_terms`, for text whose word runs are ``words``.

    Cleaned text is words and single spaces, so a term (plus optional ``s``/``es``) occurs as a
    whole word exactly when one of its spellings is one of the words; only phrases need a regex.
    """
    if not terms:
        return empty_strings()
    per_term = present([F.when(_word_test(words, folded, [t], True), F.lit(t)) for t in terms])
    return F.when(_word_test(words, folded, terms, True), per_term).otherwise(empty_strings())


def labels_by_word_terms(words: Column, folded: Column,
                         groups: Sequence[tuple[str, Sequence[str]]]) -> Column:
    """Labels of the groups with any term present (plural allowed), in group order."""
    return present([F.when(_word_test(words, folded, terms, True), F.lit(label))
                    for label, terms in groups])


def has_any_term(folded: Column, terms: Sequence[str], plural: bool = True) -> Column:
    if not terms:
        return F.lit(False)
    return folded.rlike(any_term_pattern(terms, plural))


def find_patterns(cleaned: Column, patterns: Sequence[str]) -> Column:
    """Every match of each pattern (bounded by non-word characters), concatenated in pattern order."""
    if not patterns:
        return empty_strings()
    bounded = [NOT_WORD_BEFORE + "(?:" + p + ")" + NOT_WORD_AFTER for p in patterns]
    found = F.concat(*[F.regexp_extract_all(cleaned, F.lit(p), 0) for p in bounded])
    # One boundary test around the alternation finds the same rows as the alternation of bounded
    # patterns (backtracking still tries every pattern) at half the cost.
    any_bounded = NOT_WORD_BEFORE + "(?:" + "|".join(patterns) + ")" + NOT_WORD_AFTER
    return F.when(cleaned.rlike(any_bounded), found).otherwise(empty_strings())


def labels_by_words(words: Column, text: Column, groups: Sequence[tuple[str, Sequence[str]]]) -> Column:
    """Labels of the groups with any keyword present as a whole word, in group order (no plurals).

    ``words`` are the maximal runs of word characters of ``text``: a one-word keyword occurs with
    no word character around it exactly when it is one of them, which is a hash-set test; keywords
    that contain other characters (phrases) fall back to a bounded regular expression.
    """
    checks = []
    for label, terms in groups:
        single = [t for t in terms if all(ch.isalnum() or ch == "_" for ch in t)]
        phrases = [t for t in terms if t not in single]
        test = F.lit(False)
        if single:
            test = F.arrays_overlap(words, F.array(*[F.lit(t) for t in single]))
        if phrases:
            test = test | (_first_words_present(words, phrases)
                           & has_any_term(text, phrases, plural=False))
        checks.append(F.when(test, F.lit(label)))
    return present(checks)


# ---------------------------------------------------------------------------------------------
# Scores
# ---------------------------------------------------------------------------------------------

def sentiment_sum(cleaned: Column, positive: Sequence[str], negative: Sequence[str],
                  negations: Sequence[str]) -> Column:
    """Sum of +1 per positive and -1 per negative token, the sign flipped right after a negation.

    Counted with four non-consuming regex scans over the space-padded cleaned text (tokens are
    exact, so boundaries are spaces): ``P - 2*P_negated - N + 2*N_negated``. A scan runs only when
    the tokens include one of its words (and a negation, for the negated counts), a hash-set test
    that skips it for most posts.
    """
    padded = F.concat(F.lit(" "), cleaned, F.lit(" "))
    tokens = F.split(cleaned, " ")

    def words(ws: Sequence[str]) -> str:
        return "(?:" + "|".join(quote_regex(w) for w in ws) + ")"

    def present(ws: Sequence[str]) -> Column:
        if any(" " in w for w in ws):
            return F.lit(True)
        return F.arrays_overlap(tokens, F.array(*[F.lit(w) for w in ws]))

    def count(ws: Sequence[str], negated: bool) -> Column:
        if not ws:
            return F.lit(0)
        before = f"(?<= {words(negations)} )" if negated and negations else "(?<= )"
        if negated and not negations:
            return F.lit(0)
        need = present(ws) & present(negations) if negated else present(ws)
        scan = F.regexp_count(padded, F.lit(before + words(ws) + "(?= )"))
        return F.when(need, scan).otherwise(F.lit(0))

    return (count(positive, False) - count(positive, True) * 2
            - count(negative, False) + count(negative, True) * 2)


def token_count(cleaned: Column) -> Column:
    """Number of space-separated tokens of cleaned text (0 for '')."""
    return F.when(cleaned == "", F.lit(0)).otherwise(
        F.length(cleaned) - F.length(F.regexp_replace(cleaned, " ", "")) + 1)


def sentiment_thousandths(total: Column, n_tokens: Column) -> Column:
    """``clamp(2 * sum / max(n, 1), -1, 1)`` in thousandths, rounded half away from zero."""
    raw = div_round(total.cast("long") * 2000, F.greatest(n_tokens, F.lit(1)))
    return F.least(F.greatest(raw, F.lit(-1000)), F.lit(1000))


def sentiment_label(total: Column, n_tokens: Column) -> Column:
    """Label on the unrounded score: positive above 0.1, negative below -0.1."""
    return (F.when(total * 20 > n_tokens, F.lit("positivo"))
            .when(total * 20 < -n_tokens, F.lit("negativo"))
            .otherwise(F.lit("neutro")))


def polarization_thousandths(left: Column, right: Column) -> Column:
    total = left + right
    return F.when(total == 0, F.lit(0)).otherwise(div_round(F.abs(left - right) * 1000, total))


def polarization_label(left: Column, right: Column) -> Column:
    return (F.when(left + right == 0, F.lit("neutro"))
            .when(left >= right, F.lit("izquierda"))
            .otherwise(F.lit("derecha")))


def toxicity_thousandths(hate: Column, terruco: Column, n_types: Column, sentiment_th: Column,
                         n_categories: int) -> Column:
    """``0.4*h + 0.3*t + 0.2*k/C + 0.1*max(0, -s)`` in thousandths, rounded half away from zero.

    Computed exactly in units of ``1 / (10000 * C)`` from the rounded sentiment (in thousandths).
    """
    c = max(n_categories, 1)
    h = hate.cast("long")
    t = terruco.cast("long")
    units = (F.lit(c) * (h * 4000 + t * 3000 + F.greatest(F.lit(0), -sentiment_th))
             + n_types.cast("long") * 2000)
    return div_round(units, 10 * c)


def preview(text: Column, n: int) -> Column:
    """The first ``n`` code points of the text (null as '')."""
    return F.substring(F.coalesce(text, F.lit("")), 1, n)


__all__ = [
    "WORD", "SPACE", "clean_text", "fold_accents", "fold_python", "match_terms", "has_any_term",
    "find_patterns", "labels_by_words", "match_terms_by_words", "labels_by_word_terms",
    "sentiment_sum", "token_count", "sentiment_thousandths", "sentiment_label",
    "polarization_thousandths", "polarization_label", "toxicity_thousandths", "preview", "scaled",
    "empty_strings", "normalize_term", "quote_regex",
]
