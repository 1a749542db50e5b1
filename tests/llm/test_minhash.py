"""Tests for MinHash near-duplicate grouping against a brute-force pairwise comparison."""

import random
import re
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pytest

from tablecast.llm.minhash import (
    MinHash,
    candidates,
    crowds,
    drop_near_duplicates,
    near_duplicates,
)
from tablecast.sources.scratch import scratch_tables
from tests.helpers import make_df, to_sorted_tuples
from tests.llm.corpus import brute_force_groups, spy_on_row_counts, make_unique_words


def shingles(text, width):
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    return {
        tuple(words[i : i + width])
        for i in range(max(len(words) - width + 1, bool(words)))
    }


def apply_random_edits(words, num_edits, rng):
    words = list(words)
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = f"edit{rng.random()}"
    return words


def make_edge_case_texts():
    """Build texts with cumulative edits, near-threshold duplicates, boilerplate and edge cases."""
    rng = random.Random(1)
    texts, edited = [], make_unique_words("chain", 150)
    for _ in range(40):
        edited = apply_random_edits(edited, rng.choice((1, 2, 6, 10)), rng)
        texts.append(edited)
    texts += [
        apply_random_edits(make_unique_words("base", 120), rng.randint(0, 9), rng)
        for _ in range(80)
    ]
    texts += [
        make_unique_words("plate", 60) + make_unique_words(n, rng.randint(3, 40))
        for n in range(80)
    ]
    texts += [
        make_unique_words("edge", 9),
        make_unique_words("edge", 11),
        make_unique_words("long", 60_000),
    ]
    texts += [
        make_unique_words("long", 30_000),
        apply_random_edits(make_unique_words("long", 60_000), 50, rng),
    ]
    edge_cases = [
        None,
        None,
        "",
        " \n",
        "One",
        "oNE\t",
        "É a",
        "é a",
        "a a a a a a a",
        "A a a a a a",
    ]
    texts = [" ".join(words) for words in texts] + edge_cases
    rng.shuffle(texts)
    return dict(enumerate(texts, -5))


def make_templated_texts(count):
    """Build texts from a 24-field template with three values per field, so no shingle is rare."""
    rng = random.Random(2)
    fields = [
        [f"a{n} b{n} c{n} d{n} value{n}.{value}" for value in range(3)]
        for n in range(24)
    ]
    return {key: " ".join(map(rng.choice, fields)) for key in range(count)}


def assert_groups_equal_brute_force(spark, texts, width, **options):
    shingle_sets = {key: shingles(text, width) for key, text in texts.items()}
    groups = brute_force_groups(
        shingle_sets, lambda a, b: a and 100 * len(a & b) >= 80 * len(a | b)
    )
    docs = make_df(spark, "doc_id long, text string", *texts.items()).repartition(3)
    actual = near_duplicates(
        docs, minhash=MinHash(shingle_words=width), **options
    ).collect()
    expected = [
        (key, len(shingle_sets[key]), group, key == group)
        for key, (_, group) in groups.items()
    ]
    assert sorted(map(tuple, actual)) == expected
    assert 1 < sum(row.kept for row in actual) < len(actual)


@pytest.mark.parametrize("width", [2, 5])
def test_groups_match_brute_force(spark, width):
    assert_groups_equal_brute_force(spark, make_edge_case_texts(), width)


@pytest.mark.parametrize("count", [300, 600])
def test_templated_texts_are_shuffled_once_without_candidate_pairs(
    spark, monkeypatch, count
):
    pair_counts = spy_on_row_counts(monkeypatch, candidates, "rare_shingle_pairs")
    shuffled_counts = spy_on_row_counts(monkeypatch, crowds, "meetings")
    assert_groups_equal_brute_force(spark, make_templated_texts(count), 2)
    assert pair_counts == [0] and 0 < sum(shuffled_counts) <= count


@pytest.mark.parametrize(
    "block_shingles", [3_000, 1], ids=["many blocks", "pairs are cheaper"]
)
def test_block_size_does_not_affect_groups(spark, monkeypatch, block_shingles):
    shuffled_counts = spy_on_row_counts(monkeypatch, crowds, "meetings")
    texts = make_templated_texts(200)
    texts |= {key: f"{texts[0]} copy{key}" for key in range(200, 300)}
    assert_groups_equal_brute_force(spark, texts, 2, block_shingles=block_shingles)
    assert (sum(shuffled_counts) > len(texts)) == (block_shingles > 1)


def test_link_tile_returns_only_edges_that_merge_components():
    rng = random.Random(3)
    shingle_sets = {
        key: {
            *rng.sample(range(70), 64),
            *rng.sample(range(key * 2 + 100, key * 2 + 120), 17),
        }
        for key in range(700)
    }
    columns = {
        "id": list(shingle_sets),
        "component": list(shingle_sets),
        "block": [0] * len(shingle_sets),
    }
    tile = pa.table(
        columns | {"shingles": [list(members) for members in shingle_sets.values()]}
    )
    edges = [
        (row["id"], row["hub"])
        for row in crowds.link_tile(tile, Fraction(4, 5)).to_pylist()
    ]

    expected = brute_force_groups(
        shingle_sets, lambda a, b: 5 * len(a & b) >= 4 * len(a | b)
    )
    undirected_edges = {*edges, *(edge[::-1] for edge in edges)}
    actual = brute_force_groups(
        {key: key for key in shingle_sets}, lambda *pair: pair in undirected_edges
    )
    assert [group for _, group in actual.values()] == [
        group for _, group in expected.values()
    ]
    assert (
        0
        < len(edges)
        == len(shingle_sets) - len({group for _, group in expected.values()})
    )


@pytest.mark.parametrize("size", [4, 40, 2_000])
def test_densified_signatures_estimate_similarity(size):
    minhash = MinHash(shingle_words=1)
    word_lists = [make_unique_words(trial, size * 3 // 2) for trial in range(200)]
    texts = [
        " ".join(part)
        for words in word_lists
        for part in (words[:size], words[size // 2 :])
    ]
    signatures = minhash.signatures(*minhash.shingle_sets(pa.array(texts)))
    assert signatures.all()
    assert np.mean(signatures[::2] == signatures[1::2]) == pytest.approx(
        1 / 3, abs=0.02
    )


def test_skewed_bucket_yields_one_pair_per_member(spark):
    entries = spark.range(5_000).selectExpr(
        "id", "explode(array(1L, 2L, id + 10)) AS bucket"
    )
    with scratch_tables(spark) as materialize:
        assert (
            candidates.stars(entries, materialize)
            .select("id", "hub")
            .distinct()
            .count()
            == 4_999
        )


def test_handles_edge_case_rows_and_column_name_collisions(spark):
    text = " ".join(make_unique_words("a", 20))
    rows = [
        (2, text),
        (2, text),
        (1, text),
        (1, text),
        (None, text),
        (None, text),
        (3, None),
    ]
    docs = make_df(spark, "doc_id long, text string", *rows).selectExpr(
        "'x' AS id", "*", "'y' AS kept", "'z' AS `a.b`"
    )
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert [row[1] for row in to_sorted_tuples(deduplicated_df)] == [1, 3, None, None]


def test_empty_input_returns_no_groups(spark):
    assert near_duplicates(make_df(spark, "doc_id long, text string")).collect() == []
