"""Text analysis for search: tokenization, stop word removal and Portuguese plural normalization."""

from collections.abc import Sequence
from dataclasses import dataclass
from os.path import commonprefix
from typing import Protocol

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    concat,
    left,
    lit,
    lower,
    regexp_extract_all,
    transform,
    when,
)

from meetmill.functions.text import coalesce_string

TOKEN_PATTERN = r"[\p{L}\p{N}]+"

# The most common Portuguese function words, and (plural, singular) suffix pairs in match order.
STOP_WORDS = tuple(
    "a o as os e de do da dos das em no na um uma para por com que se não".split()
)
PLURAL_SUFFIXES = (
    ("ões", "ão"),
    ("ães", "ão"),
    ("ais", "al"),
    ("éis", "el"),
    ("ns", "m"),
    ("res", "r"),
    ("zes", "z"),
    ("s", ""),
)
MIN_PLURAL_LENGTH = 4


def tokenize(text: Column | str) -> Column:
    """Split text into lowercase alphanumeric tokens, preserving accents. Null yields an empty array."""
    return regexp_extract_all(lower(coalesce_string(text)), lit(TOKEN_PATTERN), 0)


class Analyzer(Protocol):
    """Normalizes tokens to lexemes. An index must be queried with the analyzer that built it."""

    def lexeme(self, token: Column) -> Column:
        """Return the token's lexeme, or null for a stop word."""

    def root(self, lexeme: str) -> str:
        """Return a prefix shared by every token that maps to this lexeme."""


@dataclass(frozen=True)
class PluralFolding:
    """Drops stop words and singularizes tokens using the first matching plural suffix."""

    stop_words: Sequence[str] = STOP_WORDS
    endings: Sequence[tuple[str, str]] = PLURAL_SUFFIXES

    def lexeme(self, token: Column) -> Column:
        length = F.length(token)
        # Fast path: one check for the suffix common to all plurals rules out most tokens.
        common_suffix = commonprefix([plural[::-1] for plural, _ in self.endings])[::-1]
        is_singular = ~token.endswith(common_suffix) | (length < MIN_PLURAL_LENGTH)
        case_expr = when(token.isin(list(self.stop_words)), None).when(
            is_singular, token
        )
        for plural, singular in self.endings:
            case_expr = case_expr.when(
                token.endswith(plural),
                concat(left(token, length - len(plural)), lit(singular)),
            )
        return case_expr.otherwise(token)

    def root(self, lexeme: str) -> str:
        return min(
            [lexeme, *(lexeme.removesuffix(singular) for _, singular in self.endings)],
            key=len,
        )


DEFAULT_ANALYZER = PluralFolding()


def analyze_tokens(
    tokens: Column | str, analyzer: Analyzer = DEFAULT_ANALYZER
) -> Column:
    """Convert an array of tokens to lexemes, preserving order and dropping stop words."""
    return array_compact(transform(tokens, lambda token: analyzer.lexeme(token)))


def analyze_text(text: Column | str, analyzer: Analyzer = DEFAULT_ANALYZER) -> Column:
    """Convert text to lexemes, preserving order and dropping stop words."""
    return analyze_tokens(tokenize(text), analyzer)
