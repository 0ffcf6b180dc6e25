"""A plain-Python model of the per-post text rules, used to check the Spark expressions.

Text is read character by character and terms are compared word by word, without the library's
patterns; only the vocabularies are shared. Scores are exact fractions, rounded half away from zero.
"""

from __future__ import annotations

import re
import unicodedata
from fractions import Fraction

from vigia import lexicon as LX


def in_word(char: str) -> bool:
    return char.isalnum() or char == "_"


def run_end(text: str, start: int, belongs) -> int:
    """The end of the run of characters from ``start`` for which ``belongs`` holds."""
    while start < len(text) and belongs(text[start]):
        start += 1
    return start


def without_links(text: str) -> str:
    kept, at = [], 0
    while at < len(text):
        lead = next((n for n, sign in ((4, "http"), (3, "www")) if text[at:at + n] == sign), 0)
        end = run_end(text, at + lead, lambda c: not c.isspace()) if lead else at
        if end > at + lead:
            at = end
        else:
            kept.append(text[at])
            at += 1
    return "".join(kept)


def without_mentions(text: str) -> str:
    kept, at = [], 0
    while at < len(text):
        end = run_end(text, at + 1, in_word)
        if text[at] == "@" and end > at + 1:
            at = end
        else:
            kept.append(text[at])
            at += 1
    return "".join(kept)


def clean(text: str | None) -> str:
    """Lower case without links and mentions. A hash sign before a word goes, other symbols part words."""
    plain, kept = without_mentions(without_links((text or "").lower())), []
    for char, following in zip(plain, [*plain[1:], " "]):
        if in_word(char) or char.isspace():
            kept.append(char)
        elif char != "#" or not in_word(following):
            kept.append(" ")
    return " ".join("".join(kept).split())


def fold(text: str) -> str:
    apart = unicodedata.normalize("NFD", text)
    return "".join(char for char in apart if unicodedata.category(char) != "Mn")


def stands_in(text: str, phrase: str, endings: tuple[str, ...] = ("",)) -> bool:
    """Whether the phrase, with one of the endings, stands in the text with no word character beside it."""
    at = text.find(phrase)
    while at >= 0:
        rest = text[at + len(phrase):]
        closed = any(rest.startswith(e) and not in_word((rest[len(e):] or " ")[0]) for e in endings)
        if closed and not in_word((" " + text[:at])[-1]):
            return True
        at = text.find(phrase, at + 1)
    return False


def present(terms, folded: str) -> list[str]:
    return [term for term in terms if stands_in(folded, fold(term.lower()), ("", "s", "es"))]


def to_thousandths(value: Fraction) -> int:
    size = (abs(value) * 2000 + 1) // 2
    return int(size if value >= 0 else -size)


def sentiment(words: list[str]) -> tuple[int, str]:
    worth = {**dict.fromkeys(LX.NEGATIVE_WORDS, -1), **dict.fromkeys(LX.POSITIVE_WORDS, 1)}
    turned = [False, *(word in LX.NEGATIONS for word in words)]
    total = sum(worth.get(word, 0) * (-1 if turn else 1) for word, turn in zip(words, turned))
    score = min(Fraction(1), max(Fraction(-1), Fraction(2 * total, max(1, len(words)))))
    label = "neutro" if abs(score) <= Fraction(1, 10) else "positivo" if score > 0 else "negativo"
    return to_thousandths(score), label


def analyse(text: str | None) -> dict:
    cleaned = clean(text)
    folded, words = fold(cleaned), cleaned.split()
    hate = present(LX.HATE_TERMS, folded)
    branded = [word for pattern in LX.TERRUCO_PATTERNS for word in words if re.fullmatch(pattern, word)]
    mood, mood_label = sentiment(words)
    sides = {"izquierda": len(present(LX.LEFT_TERMS, folded)), "derecha": len(present(LX.RIGHT_TERMS, folded))}
    hits = sum(sides.values())
    gap = Fraction(abs(sides["izquierda"] - sides["derecha"]), hits) if hits else Fraction(0)
    types = [name for name, terms in LX.DISCRIMINATION_CATEGORIES if present(terms, folded)]
    toxicity = to_thousandths(sum((Fraction(4 if hate else 0, 10), Fraction(3 if branded else 0, 10),
                                   Fraction(len(types), 20), Fraction(max(0, -mood), 10_000))))
    return {
        "cleaned": cleaned, "folded": folded, "hate_words": hate, "is_hate_speech": hate != [],
        "terruco_matches": branded, "is_terruco": branded != [], "sentiment_score": mood / 1000,
        "sentiment_label": mood_label, "left_hits": sides["izquierda"], "right_hits": sides["derecha"],
        "political_label": max(sides, key=sides.get) if hits else "neutro", "polarization_index": to_thousandths(gap) / 1000,
        "discrimination_types": types, "toxicity_score": toxicity / 1000, "needs_review": toxicity > 500,
        "text_preview": (text or "")[:100],
    }


def topics(text: str | None) -> list[str]:
    folded = fold((text or "").lower())
    return [name for name, words in LX.TOPIC_KEYWORDS if any(stands_in(folded, w) for w in words)] or ["otros"]
