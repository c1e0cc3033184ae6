"""Text normalisation: whitespace trimming, case folding and accent folding."""

from __future__ import annotations

import json
import unicodedata
from functools import lru_cache

from pyspark.sql import Column
from pyspark.sql import functions as F

# Whitespace characters stripped from both ends of a text (SQL trim only
# removes spaces): space, tab, line feed, carriage return, form feed,
# vertical tab and no-break space.
_WHITESPACE = " \t\n\r\f\u000b\u00a0"


def trim_ws(c: Column | str) -> Column:
    """Strip leading and trailing whitespace, tabs included."""
    return F.btrim(F.col(c) if isinstance(c, str) else c, F.lit(_WHITESPACE))


def normalize_lower(c: Column | str) -> Column:
    return F.lower(trim_ws(c))


def normalize_upper(c: Column | str) -> Column:
    return F.upper(trim_ws(c))


def without_accents(text: str) -> str:
    """The text in compatibility decomposition, less all combining marks."""
    return "".join(c for c in unicodedata.normalize("NFKD", text) if not unicodedata.combining(c))


# Korean syllables are composed by rule from lead, vowel and tail letters.
_SYLLABLES = range(0xAC00, 0xD7A4)
_LEADS, _VOWELS, _TAILS = ("".join(map(chr, range(first, first + n))) for first, n in ((0x1100, 19), (0x1161, 21), (0x11A8, 27)))


@lru_cache(maxsize=1)
def _folded_characters() -> tuple[str, str, dict[str, str]]:
    """What :func:`without_accents` makes of every other character it changes:
    one letter (or nothing, at the end of the list), or several."""
    single, removed, several = {}, "", {}
    for c in map(chr, (*range(0x80, 0xAC00), *range(0xE000, 0x110000))):
        folded = without_accents(c)
        if folded == c:
            continue
        if len(folded) > 1:
            several[c] = folded
        elif folded:
            single[c] = folded
        else:
            removed += c
    return "".join(single) + removed, "".join(single.values()), several


def _ranges(characters: list[str]) -> str:
    """A regular expression for any of the sorted characters."""
    found: list[list[int]] = []
    for code in map(ord, characters):
        if found and code == found[-1][1] + 1:
            found[-1][1] = code
        else:
            found.append([code, code])
    return "[" + "".join(f"\\x{{{low:x}}}-\\x{{{high:x}}}" for low, high in found) + "]"


def fold_accents(c: Column | str) -> Column:
    """Remove accents as :func:`without_accents` does.

    ASCII texts stay as they are.  Most other characters become one letter at most,
    which one translation does.  Only texts in which more than ASCII is left after
    it are searched for ligatures and the like, and taken apart if they hold any.
    """
    source, target, several = _folded_characters()
    text = F.col(c) if isinstance(c, str) else c
    expansions = F.from_json(F.lit(json.dumps(several)), "map<string,string>")

    def spread(letter: Column) -> Column:
        place = F.ascii(letter) - _SYLLABLES.start
        at = lambda letters, n: F.substring(F.lit(letters), n.cast("int") + 1, F.lit(1))
        tail = F.when(place % 28 > 0, at(_TAILS, place % 28 - 1)).otherwise("")
        syllable = F.concat(at(_LEADS, F.floor(place / 588)), at(_VOWELS, F.floor(place % 588 / 28)), tail)
        return F.when(place.between(0, len(_SYLLABLES) - 1), syllable).otherwise(F.coalesce(F.try_element_at(expansions, letter), letter))

    longer = _ranges(sorted([*several, *map(chr, _SYLLABLES)]))
    taken_apart = F.array_join(F.transform(F.split(text, ""), spread), "")
    plain = lambda t: F.octet_length(t) == F.length(t)
    translated = F.translate(text, source, target)
    return F.when(plain(text), text).when(plain(translated) | ~text.rlike(longer), translated).otherwise(F.translate(taken_apart, source, target))
