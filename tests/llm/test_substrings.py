"""Tests for substring deduplication against a brute-force sliding window implementation."""

import random
import re

from tablecast.llm.substrings import RepeatMatcher, dedup, remove_repeats
from tablecast.operators.joins import join_lookup
from tests.helpers import make_df
from tests.llm.corpus import make_unique_words

SCHEMA = "doc_id long, text string"


def split(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def brute_force_deduplicate(texts, width):
    seen, deduplicated = set(), {}
    for key in sorted(texts):
        words = split(texts[key])
        windows = [tuple(words[i : i + width]) for i in range(len(words) - width + 1)]
        removed = {
            i + j
            for i, window in enumerate(windows)
            if window in seen
            for j in range(width)
        }
        deduplicated[key] = [word for i, word in enumerate(words) if i not in removed]
        seen.update(windows)
    return deduplicated


def assert_equals_brute_force(spark, texts, matcher):
    docs = make_df(spark, SCHEMA, *texts.items()).repartition(3)
    actual = dict(remove_repeats(docs, matcher=matcher).drop("text").collect())
    expected = brute_force_deduplicate(texts, matcher.min_words)
    assert {key: split(result.text) for key, result in actual.items()} == expected
    for key, result in actual.items():
        assert result.n_words == len(split(texts[key]))
        assert result.n_removed == result.n_words - len(expected[key])
        assert result.n_removed == sum(span.end - span.start for span in result.spans)
        assert all(a.end < b.start for a, b in zip(result.spans, result.spans[1:]))


def test_overlapping_repeats_from_small_vocabulary_match_brute_force(
    spark, shuffled_joins
):
    rng = random.Random(2)
    texts = {
        n: " ".join(rng.choices("ab", k=rng.randint(0, 60))) for n in range(-20, 130)
    }
    assert_equals_brute_force(
        spark, texts, RepeatMatcher(11, anchor_words=3, block_words=7)
    )


def test_frequent_anchors_are_processed_in_slices(spark):
    rng = random.Random(5)
    texts = {n: " ".join(rng.choices("ab", k=rng.randint(5, 12))) for n in range(80)}
    assert_equals_brute_force(
        spark, texts, RepeatMatcher(7, anchor_words=3, slice_runs=8)
    )


def test_join_size_is_bounded_for_near_duplicates_of_atypical_first_text(
    spark, monkeypatch
):
    rng = random.Random(4)
    words = make_unique_words("copy", 200)
    row_counts = []

    def spy_join_lookup(*args, **kwargs):
        joined_df = join_lookup(*args, **kwargs)
        row_counts.append(joined_df.count() if "words" in joined_df.columns else 0)
        return joined_df

    def make_near_duplicate(doc_id):
        position = rng.randrange(200) if doc_id else 100
        return " ".join([*words[:position], f"own{doc_id}", *words[position + 1 :]])

    monkeypatch.setattr(dedup, "join_lookup", spy_join_lookup)
    texts = {doc_id: make_near_duplicate(doc_id) for doc_id in range(1_000)}
    assert_equals_brute_force(spark, texts, RepeatMatcher())
    # Each near-duplicate has 50 windows spanning the first text's edit, but they form few runs.
    assert 0 < sum(row_counts) <= 6 * len(texts)


def test_long_periodic_passage_has_few_anchors_and_is_fully_removed(spark):
    def make_periodic_text(doc_id, repeats):
        return " ".join(
            [*make_unique_words(doc_id, 60), *["la", "di"] * repeats, f"end{doc_id}"]
        )

    texts = dict(enumerate(map(make_periodic_text, range(5), [24, 25, 26, 5_000, 300])))
    anchors = make_df(spark, SCHEMA, *texts.items()).select(
        RepeatMatcher().anchors("text")
    )
    assert max(len(row[0]) for row in anchors.collect()) < 20
    assert_equals_brute_force(spark, texts, RepeatMatcher())


def test_removes_repeated_passages_of_at_least_fifty_words(spark):
    rng = random.Random(3)
    passage = make_unique_words("passage", 400)
    long_passage = make_unique_words("long", 200_000)
    texts = [
        passage[100:149],
        passage[100:150],
        ["x"] + passage[100:149],
        ["x"] + passage[100:150],
    ]
    for i in range(60):
        start = rng.randrange(300)
        excerpt = passage[start : start + rng.randint(30, 120)]
        texts.append(
            make_unique_words(i, rng.randint(0, 30)) + excerpt + ["tail"] * (i % 3)
        )
    texts += [
        ["same"] * 300,
        ["same"] * 49,
        ["same"] * 70,
        long_passage,
        long_passage[-60:],
    ]
    texts.append(make_unique_words("echo", 60) * 2)
    joined = [rng.choice((" ", "\n", " \t")).join(words) for words in texts]
    assert_equals_brute_force(
        spark, dict(enumerate([*joined, None, "", " "])), RepeatMatcher()
    )


def test_preserves_whitespace_and_columns_for_edge_case_rows(spark):
    rows = [
        (1, "a b c d"),
        (1, "a b c d"),
        (1, "z a b c"),
        (2, " x\n\na  b\tc y \n"),
        (2, " x\n\na  b\tc y \n"),
        (3, "A b c"),
        (4, None),
        (None, "a b c d"),
    ]
    docs = make_df(spark, SCHEMA, *rows).selectExpr(
        "*", "1 AS doc", "2 AS spans", "3 AS `row.x`"
    )
    result = remove_repeats(docs, matcher=RepeatMatcher(3, anchor_words=2))
    assert result.columns == [*docs.columns, "deduplicated"]
    actual = result.collect()
    assert len(actual) == len(rows)
    for row in actual:
        assert row.deduplicated.text == (" x\n\ny \n" if row.doc_id == 2 else row.text)


def test_empty_input_returns_no_rows(spark):
    assert remove_repeats(make_df(spark, SCHEMA)).collect() == []
