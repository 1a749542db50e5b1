"""Test tokenization, token hashing and connected components."""

import random
import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tablecast.llm.components import connected_components, merge_components
from tablecast.llm.words import TokenizedBatch, word_count
from tablecast.sources.scratch import scratch_tables
from tests.helpers import make_df
from tests.llm.corpus import brute_force_groups

TEXTS_STRATEGY = st.lists(
    st.none() | st.text("ab \t\r\x0b\x00\x1c\xa0é", max_size=30), max_size=6
)


@settings(deadline=None, database=None)
@given(TEXTS_STRATEGY)
def test_tokenizer_splits_on_ascii_whitespace(texts):
    batch = TokenizedBatch.of(pa.array(["skipped", *texts], pa.string())[1:])
    expected = [re.findall(r"[^\x20\x09-\x0D]+", text or "") for text in texts]
    actual = [
        batch.data[start:end].tobytes().decode()
        for start, end in zip(batch.starts, batch.ends)
    ]
    assert actual == sum(expected, [])
    assert batch.counts.tolist() == [len(tokens) for tokens in expected]
    hashes = batch.hashes().tolist()
    assert len(set(zip(actual, hashes))) == len(set(actual)) == len(set(hashes))


def test_long_token_hash_depends_on_every_byte():
    tokens = ["a" * position + "b" + "a" * (99 - position) for position in range(100)]
    assert len(np.unique(TokenizedBatch.of(pa.array(tokens)).hashes())) == 100


def test_word_counts_align_with_rows_across_batch_slices(spark):
    counts = [0, 600_000, 3, 400_000, 400_000, 1]
    texts_df = make_df(
        spark, "n bigint, text string", *((n, "a " * n) for n in counts), (0, None)
    )
    rows = texts_df.coalesce(1).select("n", word_count("text")).collect()
    assert len(rows) == 7 and all(expected == actual for expected, actual in rows)


def test_connected_components_handle_long_chains_and_incremental_edges(spark):
    nodes = random.Random(0).sample(range(1_000), 60)
    edges = [
        *zip(nodes[:40], nodes[1:40]),
        *((nodes[40], leaf) for leaf in nodes[41:50]),
        (7, 7),
    ]
    new_edges = [(nodes[45], nodes[55]), (nodes[55], nodes[3]), (nodes[57], nodes[58])]

    def compute_expected_components(pairs):
        edge_set = set(pairs)
        groups = brute_force_groups(
            {n: n for n in nodes}, lambda a, b: {(a, b), (b, a)} & edge_set
        )
        return {
            node: group_id for node, (_, group_id) in groups.items() if node != group_id
        }

    with scratch_tables(spark) as materialize:
        components_df = connected_components(
            make_df(spark, "a long, b long", *edges), materialize
        )
        assert dict(components_df.collect()) == compute_expected_components(edges)
        merged_df = merge_components(
            components_df, make_df(spark, "a long, b long", *new_edges), materialize
        )
        assert dict(merged_df.collect()) == compute_expected_components(
            edges + new_edges
        )
