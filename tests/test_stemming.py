"""Tests for the stemming expression against known stems and a pure Python reference implementation."""

import itertools

from pyspark.sql.functions import col

from meetmill.functions.stemming import (
    DERIVATIONAL_SUFFIXES,
    RESIDUAL_SUFFIXES,
    VERB_SUFFIXES,
    Stemming,
    stem,
)
from tests.samples import evaluate_expression

# From the sample vocabulary published with the Snowball algorithm.
PUBLISHED_STEMS = """
    boa:boa boas:boas boataria:boat boates:boat boatos:boat bobagem:bobag bobagens:bobagens bobalhões:bobalhõ
    bobear:bob bobeira:bobeir bobinhos:bobinh bocadas:boc bocaiúva:bocaiúv boçal:boçal bodoque:bodoqu boem:boem
    boemia:boem boêmio:boêmi bogotá:bogot boi:boi bóia:bói boiando:boi quicaram:quic quilométricas:quilométr
    química:químic quimioterapia:quimioterap quimioterápicos:quimioteráp quinhão:quinhã quintal:quintal
    quintessência:quintessent quintuplicou:quintuplic quinze:quinz
"""
# Computed by hand for rules that the published sample does not cover.
HAND_COMPUTED_STEMS = """
    rapidamente:rapid comparativamente:compar automaticamente:automat finalmente:final responsabilidade:respons
    administrativo:administr metodologia:metodolog resolução:resolu integrações:integr entregue:entreg
    negociar:negoc negocie:negoc começou:comec preço:prec anuncie:anunc
"""


def test_stems_match_known_values(spark):
    expected = dict(
        pair.split(":") for pair in (PUBLISHED_STEMS + HAND_COMPUTED_STEMS).split()
    )
    assert (
        dict(
            zip(
                expected, evaluate_expression(spark, stem(col("value")), list(expected))
            )
        )
        == expected
    )
    assert all(
        word.startswith(Stemming(()).root(lexeme)) for word, lexeme in expected.items()
    )


def get_stem_regions(word):
    letter_classes = "".join(
        "v" if letter in "aeiouáéíóúâêô" else "c" for letter in word
    )

    def find_match_end(pattern, start):
        index = letter_classes.find(pattern, start)
        return len(word) if index < 0 else index + len(pattern)

    rv = {"cv": 3, "vv": find_match_end("c", 2)}.get(
        letter_classes[:2], find_match_end("v", 2)
    )
    return {
        "r1": find_match_end("vc", 0),
        "r2": find_match_end("vc", find_match_end("vc", 0)),
        "rv": rv,
    }


def reference_stem(token):
    word = token.replace("ã", "a~").replace("õ", "o~")
    regions = get_stem_regions(word)

    def strip_suffix(text, region, suffixes):
        return text.removesuffix(
            max(
                filter(text[regions[region] :].endswith, ["", *suffixes.split()]),
                key=len,
            )
        )

    rules = [
        (suffix, *rule)
        for suffixes, *rule in DERIVATIONAL_SUFFIXES
        for suffix in suffixes.split()
    ]
    rules += [
        (suffix, "rv", "ir", None)
        for suffix in ("ira", "iras")
        if word.endswith("e" + suffix)
    ]
    matching_rules = sorted(
        (rule for rule in rules if word.endswith(rule[0])),
        key=lambda rule: -len(rule[0]),
    )
    stemmed = strip_suffix(word, "rv", VERB_SUFFIXES)
    changed = stemmed != word
    for suffix, region, replacement, preceding_suffixes in matching_rules[:1]:
        if strip_suffix(word, region, suffix) != word:
            stemmed = (
                strip_suffix(word.removesuffix(suffix), "r2", preceding_suffixes or "")
                + replacement
            )
            changed = True
    if not changed:
        stemmed = strip_suffix(word, "rv", RESIDUAL_SUFFIXES)
    elif stemmed.endswith("ci"):
        stemmed = strip_suffix(stemmed, "rv", "i")
    result = strip_suffix(stemmed, "rv", "e é ê")
    if result != stemmed and result.endswith(("gu", "ci")):
        result = strip_suffix(result, "rv", "u i")
    elif stemmed.endswith("ç"):
        result = stemmed[:-1] + "c"
    return result.replace("a~", "ã").replace("o~", "õ")


def test_stems_match_reference_for_every_suffix_on_short_and_long_words(spark):
    suffixes = " ".join(
        [
            VERB_SUFFIXES,
            RESIDUAL_SUFFIXES,
            "e é ê ç eira",
            *(rule[0] for rule in DERIVATIONAL_SUFFIXES[:-1]),
        ]
    )
    suffixes = suffixes.replace("a~", "ã").replace("o~", "õ").split()
    infixes = ["", "c", "ç", "gu", "ci", "ativ", "abil", "ante"]
    words = [
        "".join(parts)
        for parts in itertools.product(
            ["", "a", "ou", "pr", "men", "consider"], infixes, suffixes
        )
    ]
    actual = dict(zip(words, evaluate_expression(spark, stem(col("value")), words)))
    assert {
        word: lexeme
        for word, lexeme in actual.items()
        if lexeme != reference_stem(word)
    } == {}
    assert all(
        word.startswith(Stemming(()).root(lexeme)) for word, lexeme in actual.items()
    )
