"""Tests for language identification using synthetic languages."""

from collections import Counter

import numpy as np
import pytest

from tablecast.llm.language import LanguageModel
from tests.helpers import make_df
from tests.llm.corpus import SYLLABLES, generate_words

SCHEMA = "text string, lang string"


def text(seed, count, lang):
    return " ".join(generate_words(seed, count, lang))


def predict_languages(spark, model, texts):
    df = make_df(spark, "text string", *zip(texts)).coalesce(1)
    return [tuple(row[0]) for row in df.select(model.predict("text")).collect()]


@pytest.fixture(scope="module")
def labelled(spark):
    rows = [(text(seed, 80, lang), lang) for lang in SYLLABLES for seed in range(30)]
    mislabelled = [
        (text(99, 80, "aa"), "bb"),
        (None, "aa"),
        ("", "cc"),
        (text(0, 9, "bb"), None),
    ]
    df = make_df(spark, SCHEMA, *rows, *mislabelled * 20)
    return df.selectExpr("*", "1 AS gram", "2 AS count")


@pytest.fixture(scope="module")
def model(labelled):
    return LanguageModel.fit(labelled)


def test_predicts_language_of_unseen_texts(spark, model):
    cases = [(lang, 50 + count, count) for lang in SYLLABLES for count in (2, 10, 500)]
    predictions = predict_languages(
        spark, model, [text(s, count, lang).upper() for lang, s, count in cases]
    )
    assert [lang for lang, _ in predictions] == [lang for lang, *_ in cases]
    assert all(0.6 < score <= 1 for _, score in predictions)


def test_bloom_filter_predictions_match_exact_ngram_sets(spark):
    def count_ngrams(text):
        padded = [f" {word} " for word in set(text.split())]
        ngrams = (
            p[i : i + n]
            for p in padded
            for n in range(1, 6)
            for i in range(len(p) - n + 1)
        )
        return Counter(ngram for ngram in ngrams if ngram != " ")

    # The last language has the same training text as the first, so they tie on every input.
    samples = {lang: text(7, 400, lang) for lang in SYLLABLES} | {
        "dd": text(7, 400, "aa")
    }
    counts = {lang: count_ngrams(sample) for lang, sample in samples.items()}
    totals = {lang: lang_counts.total() + 1_000 for lang, lang_counts in counts.items()}

    def score_ngram(lang, ngram):
        freqs = {other: counts[other][ngram] / totals[other] for other in counts}
        max_freq = max(freqs.values())
        return sum(
            freqs[lang] >= threshold * max_freq > 0
            for threshold in (0.6, 0.25, 0.1, 0.03)
        )

    def predict_exact(mixed_text):
        return max(
            counts,
            key=lambda lang: sum(
                score_ngram(lang, g) for g in count_ngrams(mixed_text).elements()
            ),
        )

    sizes = np.random.default_rng(1).integers(1, 12, (40, len(SYLLABLES))).tolist()
    texts = [
        " ".join(map(text, [seed] * 3, row, SYLLABLES))
        for seed, row in enumerate(sizes)
    ]
    model = LanguageModel.fit(make_df(spark, SCHEMA, *zip(samples.values(), samples)))
    expected = list(map(predict_exact, texts))
    assert [lang for lang, _ in predict_languages(spark, model, texts)] == expected
    assert set(expected) == set(SYLLABLES)


def test_prediction_uses_full_text(spark, model):
    long_text = text(1, 100, "bb") + " 12345" * 900_000 + " " + text(2, 2_000, "cc")
    assert predict_languages(spark, model, [long_text])[0][0] == "cc"


def test_texts_without_letters_and_unknown_scripts(spark, model):
    predictions = predict_languages(
        spark, model, [None, "", " 12 !? 😀 \u0301 ™", "καλημέρα κόσμε"]
    )
    assert predictions[:3] == [("und", 0.0)] * 3
    assert predictions[3][0] in SYLLABLES and predictions[3][1] < 0.05


def test_saturated_bloom_filter_does_not_bias_prediction(spark, model):
    rng = np.random.default_rng(0)
    noise = (rng.random(model.slices.shape[0]) < 0.9) * np.uint8(0xF0)
    slices = model.slices.copy()
    slices[:, 0] |= noise
    saturated_model = LanguageModel(model.languages, slices)
    ngram_hashes = rng.integers(2**63, size=50_000).view(np.uint64)
    observed_fpr = (
        np.bitwise_count(saturated_model.bitmasks(ngram_hashes)[:, 0] >> 4).mean() / 4
    )
    assert saturated_model.false_positive_rates()[1] == pytest.approx(
        observed_fpr, abs=0.01
    )

    cjk_text = " ".join(
        "".join(map(chr, word)) for word in rng.integers(0x4E00, 0x9000, (300, 5))
    )
    assert (
        predict_languages(spark, saturated_model, [f"{text(3, 300, 'cc')} {cjk_text}"])[
            0
        ][0]
        == "cc"
    )


def test_predicts_undetermined_without_labels(spark):
    assert predict_languages(
        spark, LanguageModel.fit(make_df(spark, SCHEMA)), ["word"]
    ) == [("und", 0.0)]
    empty_model = LanguageModel.fit(make_df(spark, SCHEMA, (None, "aa"), ("12", "aa")))
    assert predict_languages(spark, empty_model, ["word"]) == [("aa", 0.0)]


def test_fit_counts_each_distinct_text_once_in_large_corpus(spark):
    # Each synthetic text is a single letter that appears in no other text.
    texts = [chr(0x4E00 + offset) for offset in range(9_000)]
    rows = [(letter, "aa") for letter in texts]
    model = LanguageModel.fit(make_df(spark, SCHEMA, *rows, *[(texts[0], "bb")] * 50))
    assert (
        predict_languages(spark, model, texts[1:])
        == [("aa", pytest.approx(0.917, abs=0.001))] * 8_999
    )
    deduplicated_model = LanguageModel.fit(
        make_df(spark, SCHEMA, *rows, (texts[0], "bb"))
    )
    assert np.array_equal(model.slices, deduplicated_model.slices)
