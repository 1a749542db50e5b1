"""Test text operators against hand-computed results. All texts are synthetic."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tablecast.operators import text
from tablecast.operators.embedding import embed
from tablecast.operators.search import search_patterns
from tablecast.operators.word_lists import WordList
from tablecast.plans.reviews import ReviewEnricher
from tablecast.sources.inputs import read_input
from tablecast.sql import register_text_functions
from tests.helpers import (
    assert_tables_equal,
    make_df,
    get_physical_plan,
    to_sorted_tuples,
)


def texts(spark, *values):
    return make_df(spark, "id int, text string", *enumerate(values))


def column(df, name):
    return [row[name] for row in df.orderBy("id").collect()]


@pytest.fixture
def enricher(spark, awkward_data):
    return ReviewEnricher.from_inputs(spark, awkward_data)


def test_sentiment_sums_weights_and_flips_sign_after_negation(spark, enricher):
    df = texts(
        spark,
        "GOOD!",
        "not, good",
        "good but awful",
        "never bad, isn't bad",
        "meh",
        None,
    )
    scores = column(
        text.score_sentiment(df, "text", enricher.lexicon, ["id"]), "sentiment"
    )
    assert scores == [*[s / np.sqrt(s * s + 15) for s in (2, -2, -2, 0, 0)], None]


def test_translation_replaces_only_glossary_terms(spark, enricher):
    df = texts(spark, "PAS  très Mal, bon😀bon\n")
    translated_df = text.translate(
        df, "text", enricher.glossary, F.lit("fr"), F.lit("en"), ["id"]
    )
    assert column(translated_df, "translated_text") == ["not  bon Mal, good😀good\n"]


def test_tokenizes_before_lowercasing(spark):
    terms_df = make_df(spark, "term string, weight int", ("İyi".lower(), 1), ("yi", -9))
    lexicon = WordList.lexicon(terms_df)
    scored_df = text.score_sentiment(texts(spark, "İyi"), "text", lexicon, ["id"])
    assert column(scored_df, "sentiment") == [0.25]


@pytest.mark.parametrize("filler_sentences", [1, 20_000])
def test_summary_selects_representative_sentences_in_short_and_long_texts(
    spark, filler_sentences
):
    filler = " ".join(f"Unique{n} words{n}." for n in range(filler_sentences))
    df = texts(spark, f"{filler} Seats, seats and screens! Tea. Seats and screens?")
    summary_df = text.summarize(df, "text", count_output="count")
    assert to_sorted_tuples(summary_df.select("summary", "count")) == [
        ("Seats, seats and screens! Seats and screens?", filler_sentences + 3)
    ]


def test_extract_answers_returns_first_top_scoring_sentence(spark):
    questions_df = make_df(
        spark, "question string", ("Which ROW, which room?",), ("Price?",)
    )
    df = texts(spark, "Room 1. Row 5, room 2. Row 6, room 3.")
    answers_df = text.extract_answers(df, "text", questions_df, "question")
    assert to_sorted_tuples(answers_df.select("answer", "score")) == [
        ("Row 5, room 2.", 2 / 3),
        (None, None),
    ]


def test_small_word_lists_avoid_shuffles_and_python_udfs(spark, awkward_data, enricher):
    plan = get_physical_plan(
        enricher.enrich(read_input(spark, awkward_data, "customer_reviews"))
    )
    assert "Exchange" not in plan and "Python" not in plan


def test_large_word_lists_use_join_and_match_inline_result(spark, any_data):
    reviews_df = read_input(spark, any_data, "customer_reviews")
    joined_df = ReviewEnricher(
        WordList.glossary(read_input(spark, any_data, "glossary_terms"), max_inline=1),
        WordList.lexicon(read_input(spark, any_data, "sentiment_terms"), max_inline=1),
    ).score(reviews_df)
    assert "Join" in get_physical_plan(joined_df)
    assert_tables_equal(
        joined_df, ReviewEnricher.from_inputs(spark, any_data).score(reviews_df)
    )


def test_sql_functions_support_large_word_lists(spark, awkward_data):
    filler_df = spark.range(100_000).selectExpr("'w' || id AS term")
    glossary_df = filler_df.selectExpr("term", "'fr'", "'en'", "'x'").union(
        make_df(
            spark,
            "a string, b string, c string, d string",
            ("café", "fr", "en", "good " * 300),
        )
    )
    glossary_df = read_input(spark, awkward_data, "glossary_terms").union(glossary_df)
    lexicon_df = read_input(spark, awkward_data, "sentiment_terms").union(
        filler_df.selectExpr("*", "1")
    )
    enricher = ReviewEnricher(
        WordList.glossary(glossary_df), WordList.lexicon(lexicon_df)
    )
    register_text_functions(spark, enricher.glossary, enricher.lexicon)

    reviews_df = read_input(spark, awkward_data, "customer_reviews").dropna(
        subset="name"
    )
    translate_expr = "text_translate(review, lang, 'en')"
    actual_df = reviews_df.selectExpr(
        "review_id",
        f"{translate_expr} AS review_en",
        f"text_sentiment({translate_expr}) AS sentiment",
    )
    assert_tables_equal(actual_df, enricher.score(reviews_df).select(actual_df.columns))


def test_sql_functions_support_literals_variables_and_chaining(spark, enricher):
    register_text_functions(
        spark, enricher.glossary, enricher.lexicon, lambda _, prompts: prompts
    )
    spark.sql("DECLARE OR REPLACE VARIABLE passage = 'Tea. Row 5. Row 6. Row 5 again.'")
    result_df = spark.sql(
        """SELECT text_translate('Pas bon', 'fr', 'en') AS english, text_sentiment(english) < 0,
                  text_summarize(passage) AS summary, length(summary),
                  text_extract_answer(passage, 'Any tea?'), text_complete('m', english),
                  size(text_embed_768(english)), size(text_embed_1024(english)),
                  text_sentiment(NULL)"""
    )
    assert result_df.collect() == [
        ("not good", True, "Row 5. Row 6.", 13, "Tea.", "not good", 768, 1024, None)
    ]


@pytest.mark.parametrize(
    "pattern, matching",
    [
        ("' OR 1=1 --", [0]),
        ("{rows} :given0", []),
        ("a\\b", [1]),
        ("x_y", [2, 3]),
        ("x%y", [2, 3, 4]),
        ("%%1_1%-%", [0]),
        ("y%x", []),
        (".", []),
        ("", [0, 1, 2, 3, 4, 5]),
        ("οδοσ", [5]),
    ],
)
def test_patterns_match_literally_except_for_like_wildcards(spark, pattern, matching):
    df = texts(spark, "' or 1=1 --", "A\\B", "X😀Y", "xİy", "x\n\ny", "ΟΔΟΣ", None)
    assert column(search_patterns(df, "text", [pattern, pattern]), "id") == matching


def test_search_handles_long_text_with_many_partial_matches(spark):
    df = texts(spark, "wait " * 200_000, "wait " * 200_000 + "minutes")
    assert column(search_patterns(df, "text", ["wait%minutes"]), "id") == [1]


def test_embeddings_ignore_case_and_punctuation_with_custom_dimensions(spark):
    df = texts(spark, "Good seats", "good...  SEATS!", "?", None)
    first, second, *missing = column(embed(df, "text", dimensions=1024), "embedding")
    assert first == second and len(first) == 1024 and missing == [None, None]


def test_custom_embedding_model_is_used_and_output_is_validated(spark):
    def embed_by_length(batch):
        return [[len(value), 4] for value in batch]

    df = texts(spark, "abc", "?", None)
    vector, *missing = column(embed(df, "text", 2, embed_by_length), "embedding")
    assert vector == pytest.approx([0.6, 0.8]) and missing == [None, None]
    with pytest.raises(Exception, match="3 finite numbers"):
        embed(df, "text", 3, embed_by_length).collect()
