"""The Snowball stemming algorithm for Portuguese, implemented as a column expression.

The algorithm temporarily encodes ``ã`` and ``õ`` as ``a~`` and ``o~``, and removes a suffix only if it falls
within one of three regions at the end of the word: R1, R2 and RV.
"""

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    find_in_set,
    length,
    lit,
    nullif,
    overlay,
    regexp_extract,
    regexp_replace,
    replace,
    struct,
    when,
)

from meetmill.functions.lists import bind

_VOWEL = "[aeiouáéíóúâêô]"
_CONSONANT = "[^aeiouáéíóúâêô]"

# Patterns matching the prefix before each region.
_REGION_PREFIXES = {
    "r1": f"(?:.*?{_VOWEL}{_CONSONANT})",
    "r2": f"(?>.*?{_VOWEL}{_CONSONANT}){{2}}",
    "rv": f".{_CONSONANT}+{_VOWEL}|{_VOWEL}{{2,}}{_CONSONANT}|{_CONSONANT}{_VOWEL}.",
}

# Noun and adjective rules: (suffixes, required region, replacement, preceding suffixes to also remove if in R2).
DERIVATIONAL_SUFFIXES = (
    (
        "eza ezas ico ica icos icas ismo ismos ável ível ista istas oso osa osos osas amento amentos imento imentos"
        " adora ador aça~o adoras adores aço~es ante antes ância",
        "r2",
        "",
        None,
    ),
    ("logia logias", "r2", "log", None),
    ("uça~o uço~es", "r2", "u", None),
    ("ência ências", "r2", "ente", None),
    ("amente", "r1", "", "ativ iv os ic ad"),
    ("mente", "r2", "", "ante avel ível"),
    ("idade idades", "r2", "", "abil ic iv"),
    ("iva ivo ivas ivos", "r2", "", "at"),
    ("(?<=e)ira (?<=e)iras", "rv", "ir", None),
)

# Verb suffixes, and residual suffixes that are removed only if no other rule applied. Both must be in RV.
VERB_SUFFIXES = (
    "ada ida ia aria eria iria ará ara erá era irá ava asse esse isse aste este iste ei arei erei irei am iam ariam"
    " eriam iriam aram eram iram avam em arem erem irem assem essem issem ado ido ando endo indo ara~o era~o ira~o"
    " ar er ir as adas idas ias arias erias irias arás aras erás eras irás avas es ardes erdes irdes ares eres ires"
    " asses esses isses astes estes istes is ais eis íeis aríeis eríeis iríeis áreis areis éreis ereis íreis ireis"
    " ásseis ésseis ísseis áveis ados idos ámos amos áramos éramos íramos ávamos íamos aríamos eríamos iríamos emos"
    " aremos eremos iremos ássemos êssemos íssemos imos armos ermos irmos eu iu ou ira iras"
)
RESIDUAL_SUFFIXES = "os a i o á í ó"
_FINAL_E = "(?<=g#?)u[eéê] (?<=c#?)i[eéê] [eéê]"


def _suffix_pattern(suffixes: str) -> str:
    return f"(?:{'|'.join(suffixes.split())})$"


def _strip_suffix(word: Column, region_start: Column, suffixes: str) -> Column:
    """Remove the longest matching suffix that falls within the region."""
    # Insert a marker at the start of the region so that no suffix can match across the boundary.
    marked = overlay(word, lit("#"), region_start + 1, 0)
    return regexp_replace(marked, f"#|{_suffix_pattern(suffixes)}", "")


def _strip_derivational_suffix(word: Column, regions: Column) -> Column:
    """Remove or replace the longest noun or adjective suffix. Return null if none matches or it is outside its region."""

    def apply_rules(base: Column) -> Column:
        case_expr = when(base == word, None)
        for suffixes, region, replacement, preceding_suffixes in DERIVATIONAL_SUFFIXES:
            matches_rule = regexp_replace(word, _suffix_pattern(suffixes), "") == base
            stemmed = (
                _strip_suffix(base, regions["r2"], preceding_suffixes)
                if preceding_suffixes
                else concat(base, lit(replacement))
            )
            case_expr = case_expr.when(
                matches_rule, when(length(base) >= regions[region], stemmed)
            )
        return case_expr

    return bind(
        regexp_replace(
            word,
            _suffix_pattern(" ".join(rule[0] for rule in DERIVATIONAL_SUFFIXES)),
            "",
        ),
        apply_rules,
    )


def stem(token: Column) -> Column:
    """Return the stem of a lowercase token."""

    def strip_suffixes(word: Column, regions: Column) -> Column:
        rv = regions["rv"]
        stemmed = coalesce(
            _strip_derivational_suffix(word, regions),
            nullif(_strip_suffix(word, rv, VERB_SUFFIXES), word),
        )
        trimmed = coalesce(
            _strip_suffix(stemmed, rv, "(?<=c#?)i"),
            _strip_suffix(word, rv, RESIDUAL_SUFFIXES),
        )
        return _strip_suffix(regexp_replace(trimmed, "ç$", "c"), rv, _FINAL_E)

    def stem_word(word: Column) -> Column:
        region_starts = (
            length(regexp_extract(word, f"^(?:{pattern}|.*)", 0)).alias(name)
            for name, pattern in _REGION_PREFIXES.items()
        )
        return bind(
            struct(*region_starts), lambda regions: strip_suffixes(word, regions)
        )

    return _apply_replacements(
        bind(_apply_replacements(token, {"ã": "a~", "õ": "o~"}), stem_word),
        {"a~": "ã", "o~": "õ"},
    )


def _apply_replacements(word: Column, replacements: dict[str, str]) -> Column:
    for old, new in replacements.items():
        word = replace(word, lit(old), lit(new))
    return word


def _portuguese_stop_words() -> Sequence[str]:
    return tuple(StopWordsRemover.loadDefaultStopWords("portuguese"))


@dataclass(frozen=True)
class Stemming:
    """Drops Spark's full list of Portuguese stop words and stems the rest, so verb forms and derived words match."""

    stop_words: Sequence[str] = field(default_factory=_portuguese_stop_words)

    def lexeme(self, token: Column) -> Column:
        return when(
            find_in_set(token, lit(",".join(self.stop_words))) == 0, stem(token)
        )

    def root(self, lexeme: str) -> str:
        # Only the rules "ência" -> "ente" and final "ç" -> "c" add letters that are not in the original word.
        return min(
            (lexeme.removesuffix(suffix) for suffix in ("ente", "ent", "c")), key=len
        )
