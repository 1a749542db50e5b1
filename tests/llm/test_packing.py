"""Tests that sequence packing assigns every token exactly once and keeps padding low."""

import random
from collections import Counter, defaultdict

import pyarrow.parquet as pq
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tablecast.llm.packing import (
    SEQUENCE_LENGTHS,
    best_fit,
    pack_sequences,
    pack_tokens,
    training_costs,
)
from tablecast.llm.queries import packed_documents
from tests.helpers import make_arrow_table, make_df, to_sorted_tuples

SCHEMA = "doc_id long, length long"


def total_cost(sizes, costs):
    bins, lengths, _ = best_fit(sorted(sizes, reverse=True), costs)
    return sum(costs[length] for length in dict(zip(bins, lengths)).values())


def test_best_fit_fills_tightest_gap_and_shrinks_bins():
    assert best_fit([7, 6, 3, 3], {10: 1.0}) == ([0, 1, 0, 1], [10] * 4, [0, 0, 7, 6])
    assert best_fit([6, 6, 6], {6: 7.0, 10: 10.0}) == ([0, 1, 2], [6, 6, 6], [0, 0, 0])


@given(
    st.lists(st.integers(1, 12), max_size=40),
    st.fixed_dictionaries({length: st.integers(1, 20) for length in (4, 7, 12)}),
)
def test_best_fit_matches_linear_scan_of_open_bins(sizes, costs):
    def choose_bin_length(min_length, available):
        return min((costs[n] / min(n, available), n) for n in costs if n >= min_length)[
            1
        ]

    free_space, used_space, bins = [], Counter(), []
    for i, size in enumerate(sizes):
        if max(free_space, default=0) < size:
            free_space.append(choose_bin_length(size, sum(sizes[i:])))
        bins.append(
            free_space.index(min(space for space in free_space if space >= size))
        )
        free_space[bins[-1]] -= size
        used_space[bins[-1]] += size
    assert best_fit(sizes, costs)[:2] == (
        bins,
        [choose_bin_length(used_space[n], used_space[n]) for n in bins],
    )


def test_new_bin_uses_length_with_lowest_cost_per_token():
    assert set(best_fit([2] * 8, {4: 4.0, 8: 9.0})[1]) == {4}
    assert set(best_fit([2] * 8, {4: 5.0, 8: 9.0})[1]) == {8}


def test_variable_lengths_cost_less_than_fixed_max_length():
    rng = random.Random(4)
    sizes = [min(8_192, 1 + int(rng.lognormvariate(5.5, 1.2))) for _ in range(5_000)]
    assert total_cost(sizes, training_costs()) < 0.95 * total_cost(
        sizes, training_costs([8_192])
    )


def test_packs_all_tokens_without_overlap(spark):
    rng = random.Random(5)
    rows = [(n, int(rng.lognormvariate(5.5, 1.3))) for n in range(3_000)]
    rows += [
        (-1, 100_000),
        (-2, 8_192),
        (-3, 8_193),
        (-4, 0),
        (-5, None),
        (None, 9),
        *[(7, 5)] * 2,
    ]
    docs = make_df(spark, SCHEMA, *rows).withColumn("piece", F.lit("clashes"))
    packed_df = pack_sequences(docs, F.col("length"), shard_pieces=1_000)
    pieces = packed_df.collect()

    actual = Counter()
    expected = Counter()
    sequences = defaultdict(list)
    for key, length in rows:
        expected[key] += length or 0
    for piece in pieces:
        actual[piece.doc_id] += piece.n_tokens
        assert piece.token_start == piece.piece * 8_192
        assert (piece.sequence_id is None) == (piece.n_tokens == 0)
        if piece.n_tokens:
            sequences[piece.sequence_id].append(piece)
    assert dict(actual) == dict(expected)
    assert len(pieces) == sum(max(1, -(-(length or 0) // 8_192)) for _, length in rows)

    for seq_pieces in sequences.values():
        offset = 0
        for piece in sorted(seq_pieces, key=lambda piece: piece.position):
            assert piece.position == offset
            offset += piece.n_tokens
        min_length = min(length for length in SEQUENCE_LENGTHS if length >= offset)
        assert {piece.sequence_length for piece in seq_pieces} == {min_length}
    assert actual.total() > 0.98 * sum(
        seq_pieces[0].sequence_length for seq_pieces in sequences.values()
    )

    repacked_df = pack_sequences(
        docs.repartition(5), F.col("length"), shard_pieces=1_000
    )
    assert to_sorted_tuples(repacked_df) == to_sorted_tuples(packed_df)


def test_empty_input_returns_no_rows(spark):
    assert pack_sequences(make_df(spark, SCHEMA), F.col("length")).collect() == []


def test_packs_null_and_very_long_texts(spark, tmp_path):
    docs = make_arrow_table(
        "doc_id long, text string", [(1, None), (2, " "), (3, "word " * 1_000_000)]
    )
    pq.write_table(docs, tmp_path / "documents.parquet")
    totals = packed_documents(spark, str(tmp_path)).groupBy("doc_id").sum("n_tokens")
    assert to_sorted_tuples(totals) == [(1, 0), (2, 0), (3, 1_000_000)]


def test_sequences_contain_every_token_exactly_once(spark, settings):
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "50"})
    rng = random.Random(6)
    costs = {16: 17, 64: 64}
    schema = "doc_id long, tokens array<int>"
    rows = [(n, rng.choices(range(999), k=rng.randrange(90))) for n in range(600)]
    rows += [(None, [1, 2]), (-1, None), (-2, [7]), (-2, [7]), (-3, list(range(5_000)))]
    docs = (
        make_df(spark, schema, *rows)
        .withColumn("partition", F.lit("clashes"))
        .repartition(2)
    )
    sequences = pack_tokens(
        docs, F.col("tokens"), costs=costs, shard_tokens=4_000
    ).collect()

    actual = Counter()
    for row in sequences:
        assert (
            sum(piece.n_tokens for piece in row.pieces)
            == row.n_tokens
            == len(row.token_ids)
        )
        assert row.sequence_length == min(
            length for length in costs if length >= row.n_tokens
        )
        for key, start, position, count in row.pieces:
            actual[key, start, *row.token_ids[position : position + count]] += 1
    splits = [
        (key, ids, start) for key, ids in rows for start in range(0, len(ids or ()), 64)
    ]
    assert actual == Counter(
        (key, start, *ids[start : start + 64]) for key, ids, start in splits
    )
    assert len({row.sequence_id for row in sequences}) == len(sequences)
    assert sum(r.n_tokens for r in sequences) > 0.95 * sum(
        r.sequence_length for r in sequences
    )
    assert pack_tokens(make_df(spark, schema), F.col("tokens")).collect() == []
