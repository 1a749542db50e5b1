"""Test answer spans and translation against brute force, and embeddings on held-out reviews."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tablecast.operators.answer_spans import WordStatistics
from tablecast.operators.embedding import embed
from tablecast.operators.learned_embedding import TextSpace
from tablecast.operators.phrases import PhraseTable
from tablecast.plans.review_analysis import REVIEW_SPACE, learned_review_embeddings
from tablecast.plans.reviews import read_reviews
from tablecast.sources.inputs import SCHEMAS
from tablecast.sql import set_variables
from tests.helpers import assert_tables_equal, make_df, to_sorted_tuples

WORD_PATTERN = r"[^\W_]+"
TEXT_SCHEMA = "id long, body string"


def make_random_texts(seed, words, separators, count=120):
    rng = random.Random(seed)
    texts = [
        "".join(
            rng.choice(separators) + rng.choice(words) for _ in range(rng.randrange(30))
        )
        for _ in range(count)
    ]
    return list(enumerate([*texts, None, "", "?! 😀" * 5_000]))


def tokenize_sentences(text):
    spans = re.finditer(r"(?s).*?(?:\n|[.!?] |\Z)", text or "")
    matches_by_sentence = (
        list(re.compile(WORD_PATTERN).finditer(text or "", *span.span()))
        for span in spans
    )
    return [
        (matches, [match[0].lower() for match in matches])
        for matches in matches_by_sentence
        if matches
    ]


def brute_force_answer_span(text, question, corpus):
    query_terms = set(re.findall(WORD_PATTERN, question.lower()))
    avg_length = np.mean(list(map(len, corpus)))
    doc_freq = Counter(
        word for words in corpus for word in query_terms.intersection(words)
    )
    idf = {
        w: math.log(1 + (len(corpus) - doc_freq[w] + 0.5) / (doc_freq[w] + 0.5))
        for w in query_terms
    }

    def bm25_score(words):
        length_norm = 0.3 + 0.9 * len(words) / avg_length
        return sum(
            idf[w] * 2.2 * words.count(w) / (words.count(w) + length_norm)
            for w in query_terms
        )

    best_score = max(
        (bm25_score(words) for _, words in tokenize_sentences(text)), default=0
    )
    if not best_score:
        return None, None, None, None
    matches, words = next(
        sent
        for sent in tokenize_sentences(text)
        if bm25_score(sent[1]) >= best_score - 1e-9
    )
    _, first, last = min(
        (last - first, first, last)
        for first in range(len(words))
        for last in range(first, len(words))
        if query_terms.intersection(words) <= set(words[first : last + 1])
    )
    start = matches[max(first - 2, 0)].start()
    end = matches[: last + 3][-1].end()
    return text[start:end], start, end, float(best_score)


@pytest.mark.parametrize("max_inline", [1_000, 0], ids=["inlined", "joined"])
def test_answer_spans_on_unseen_texts_match_brute_force(spark, store, max_inline):
    words = ["seat", "Seat", "row", "été", "5", "𝐀", *["and", "so"] * 4]
    separators = [" "] * 12 + [". ", ".", "!  ", "\n", " 😀 ", ", ", "_"]
    train = make_random_texts(1, words, separators)
    test = make_random_texts(2, [*words, "unseen"], separators)
    train_stats = WordStatistics.count(make_df(spark, TEXT_SCHEMA, *train), "body")
    saved_stats = WordStatistics(
        train_stats.save(store.vocabularies, "words").table, max_inline
    )

    questions = list(
        enumerate(["Which row, which SEAT? Row 5?", "unseen été", "nothing", ""])
    )
    df = make_df(spark, TEXT_SCHEMA, *test)
    questions_df = make_df(spark, "number long, ask string", *questions)
    actual = saved_stats.answer(df, "body", questions_df, "ask", ["number"]).drop(
        "body", "ask"
    )
    corpus = [words for _, text in train for _, words in tokenize_sentences(text)]
    expected = [
        (n, q, *brute_force_answer_span(text, question, corpus))
        for n, text in test
        for q, question in questions
    ]
    assert_tables_equal(
        actual, make_df(spark, actual.schema.toNullable().toDDL(), *expected)
    )

    saved_stats.register("span")
    set_variables(spark, wondering=questions[0][1])
    sql_df = spark.sql("SELECT id, span(body, wondering) AS found FROM {rows}", rows=df)
    assert_tables_equal(
        sql_df.select("id", "found.*"), actual.where("number = 0").drop("number")
    )


def brute_force_replace_phrases(text, glossary):
    longest_first = sorted(glossary, key=lambda source: -source.count(" "))
    sources = "|".join(source.replace(" ", " +") for source in longest_first)
    pattern = re.compile(rf"(?i)(?<![^\W_])(?:{sources})(?![^\W_])")
    replaced = pattern.sub(
        lambda match: glossary[" ".join(match[0].lower().split())], text
    )
    return replaced, sum(" " in match for match in pattern.findall(text))


@pytest.mark.parametrize("max_inline", [1_000, 0], ids=["inlined", "joined"])
def test_phrase_translation_matches_brute_force(spark, max_inline):
    to_english = {"a": "one", "a b": "two", "a b c a": "four", "b c": "up", "é": "one"}
    glossary_rows = [
        (term, "xx", "en", translated) for term, translated in to_english.items()
    ]
    glossary_rows += [
        ("a b", "xx", "en", "zwei"),
        ("all", "en", "xx", "a b"),
        ("twin", "en", "xx", "c c"),
    ]
    glossary_rows += [("one two", "en", "yy", "three"), ("up", "en", "yy", "haut")]
    glossary_df = make_df(spark, SCHEMAS["glossary_terms"], *glossary_rows)
    texts = make_random_texts(3, "aAbcÉ", [" "] * 8 + ["  ", "\t", ", ", "_", ""])

    expected = []
    for text_id, text in texts:
        en_text, en_count = brute_force_replace_phrases(
            text or "", to_english | {"c c": "twin"}
        )
        yy_text, yy_count = brute_force_replace_phrases(
            en_text, {"one two": "three", "up": "haut"}
        )
        results = {
            "en": ("direct", en_text, en_count),
            "yy": ("via_en", yy_text, en_count + yy_count),
        }
        for lang in ("en", "xx", "yy", "zz"):
            result = (
                [None] * 3 if text is None else results.get(lang, ("none", text, 0))
            )
            expected.append((text_id, text, lang, *result))
    actual = PhraseTable(glossary_df, max_inline=max_inline).translate(
        make_df(spark, TEXT_SCHEMA, *texts),
        "body",
        F.lit("xx"),
        ["en", "xx", "yy", "zz"],
        ["id"],
    )
    assert Counter(to_sorted_tuples(actual)) == Counter(expected)


def test_held_out_nearest_neighbours_share_sentiment_and_words(
    spark, medium_data, store, store_dir
):
    learned_df = learned_review_embeddings(spark, medium_data, store_dir=store_dir)
    hashed_df = embed(read_reviews(spark, medium_data).drop("stars"), "review")
    reviews = learned_df.join(
        hashed_df.withColumnRenamed("embedding", "hashed"), "review_id"
    )
    reviews = (
        reviews.where("word_count > 0 AND stars IN (1, 2, 4, 5)")
        .orderBy("review_id")
        .toPandas()
    )
    train = reviews[reviews.is_training]
    test = reviews[~reviews.is_training]

    def find_neighbours(column):
        similarities = np.stack(test[column]) @ np.stack(train[column]).T
        return np.argsort(-similarities, axis=1, kind="stable")[:, :10]

    same_sentiment = np.equal.outer(
        test.stars.to_numpy() > 3, train.stars.to_numpy() > 3
    )
    test_words, train_words = (
        [set(re.findall(WORD_PATTERN, t.lower())) for t in split.review]
        for split in (test, train)
    )
    jaccard = np.array(
        [[len(a & b) / len(a | b) for b in train_words] for a in test_words]
    )
    learned_agreement = np.take_along_axis(
        same_sentiment, find_neighbours("embedding"), 1
    )
    neighbour_jaccard = np.take_along_axis(jaccard, find_neighbours("embedding"), 1)
    hashed_agreement = np.take_along_axis(same_sentiment, find_neighbours("hashed"), 1)
    assert learned_agreement.mean() >= max(0.72, hashed_agreement.mean() + 0.03)
    assert neighbour_jaccard.mean() >= 2 * jaccard.mean()

    texts = ["Great film!", " great, FILM", "Zzyzx", "Qwghlm", "?!", None]
    model = TextSpace.load(store.vocabularies, REVIEW_SPACE)
    model.register(spark, "vector_of", 1_024)
    embedded_df = model.embed(
        make_df(spark, TEXT_SCHEMA, *enumerate(texts)), "body", 1_024
    )
    _, vectors, sql_vectors = zip(
        *to_sorted_tuples(embedded_df.selectExpr("id", "embedding", "vector_of(body)"))
    )
    assert (
        vectors == sql_vectors and vectors[0] == vectors[1] and vectors[2] != vectors[3]
    )
    assert np.linalg.norm(vectors[:4], axis=1) == pytest.approx(1, abs=1e-5)
    assert len(vectors[0]) == 1_024 and vectors[4:] == (None, None)


def test_cooccurring_words_have_similar_embeddings(spark):
    rng = random.Random(4)
    topics = ["popcorn nachos soda salty", "seat legroom aisle recliner"]
    texts = [" ".join(rng.sample(rng.choice(topics).split(), 3)) for _ in range(200)]
    model = TextSpace.fit(
        make_df(spark, TEXT_SCHEMA, *enumerate(texts)), "body", topics=2
    )
    words_df = make_df(spark, TEXT_SCHEMA, *enumerate(["popcorn", "nachos", "aisle"]))
    snack, other_snack, seating = (
        np.array(row[2]) for row in to_sorted_tuples(model.embed(words_df, "body"))
    )
    assert snack @ other_snack > snack @ seating + 0.3


def test_empty_input_produces_usable_embedding_model(
    spark, empty_data, store, store_dir
):
    assert learned_review_embeddings(spark, empty_data, store_dir=store_dir).isEmpty()
    model = TextSpace.load(store.vocabularies, REVIEW_SPACE)
    rows = model.embed(
        make_df(spark, TEXT_SCHEMA, (1, "new words"), (2, None)), "body"
    ).collect()
    assert (
        np.linalg.norm(rows[0].embedding) == pytest.approx(1)
        and rows[1].embedding is None
    )
