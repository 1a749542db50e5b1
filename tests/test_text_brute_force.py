"""Compare text expressions with a pure-Python reference implementation on random synthetic text."""

import math
import random
import re
import unicodedata
from collections import Counter
from fractions import Fraction
from itertools import groupby

from tablecast.operators.word_lists import WordList
from tablecast.plans.reviews import ENRICHED_COLUMNS, ReviewEnricher
from tests.helpers import make_df

GLOSSARY = {"bon": "good", "pas": "not", "été": "bad. Never", "½": ""}
LEXICON = {"good": 2, "bad": -3, "no": 1, "οδος": 4}
TEXT_FRAGMENTS = [
    *"good BAD not No never bon PAS ÉTÉ ΟΔΟΣ ½ 7 映 𝐀 İ ß".split(),
    *" . ! ? \n\t\r'’_😀\N{COMBINING ACUTE ACCENT}\N{NO-BREAK SPACE}\N{LINE SEPARATOR}",
    *[" ", ". "] * 5,
]


def brute_force_segments(text):
    groups = groupby(text, key=lambda char: unicodedata.category(char)[0] in "LN")
    return [(is_word, "".join(chars)) for is_word, chars in groups]


def brute_force_words(text):
    return [
        segment.lower() for is_word, segment in brute_force_segments(text) if is_word
    ]


def translated(text):
    return "".join(
        GLOSSARY.get(segment.lower(), segment)
        for _, segment in brute_force_segments(text)
    )


def sentiment(text):
    bigrams = zip([None, *brute_force_words(text)], brute_force_words(text))
    total = sum(
        LEXICON.get(word, 0) * (-1 if prev in ("not", "no", "never") else 1)
        for prev, word in bigrams
    )
    return total / math.sqrt(total * total + 15)


def brute_force_summary(text):
    word_counts = Counter(brute_force_words(text))
    sentences = [
        segment.strip(" ")
        for segment in re.split(r"\n|(?<=[.!?]) +", text)
        if brute_force_words(segment)
    ]
    scores = [
        Fraction(
            sum(map(word_counts.get, brute_force_words(s))), len(brute_force_words(s))
        )
        for s in sentences
    ]
    top_indices = sorted(range(len(sentences)), key=lambda i: -scores[i])[:2]
    return " ".join(sentences[i] for i in sorted(top_indices))


def test_enrichment_matches_brute_force(spark):
    rng = random.Random(0)
    texts = [
        "".join(rng.choices(TEXT_FRAGMENTS, k=size))
        for size in (1, 3, 10, 60, 2_000) * 60
    ]
    glossary_rows = [
        (term, "fr", "en", translation) for term, translation in GLOSSARY.items()
    ]
    schema = "term string, from_lang string, to_lang string, translated string"
    enricher = ReviewEnricher(
        WordList.glossary(make_df(spark, schema, *glossary_rows)),
        WordList.lexicon(make_df(spark, "term string, weight int", *LEXICON.items())),
    )
    reviews_df = make_df(spark, "review_id long, review string", *enumerate(texts))
    enriched_df = enricher.enrich(
        reviews_df.selectExpr("*", "'Ann' AS name", "'fr' AS lang")
    )
    actual = enriched_df.orderBy("review_id").select(*ENRICHED_COLUMNS).collect()
    assert actual == [
        (text, sentiment(text), brute_force_summary(text))
        for text in map(translated, texts)
    ]
