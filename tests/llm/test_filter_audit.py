"""Tests for the filter order audit against a brute-force evaluation of every permutation."""

import random
from itertools import permutations

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tablecast.llm import queries, queries_sql
from tablecast.llm.filter_audit import SubsetSurvivors, order_report, with_copy_flag
from tablecast.llm.filter_audit.survival import positional_popcounts
from tests.helpers import (
    make_arrow_table,
    assert_tables_equal,
    run_duckdb,
    make_df,
    to_sorted_tuples,
)
from tests.llm.corpus import make_unique_words

SCHEMA = "lang string, fails array<boolean>, good boolean"


@given(st.lists(st.tuples(st.integers(0, 3), st.integers(0, 2**32 - 1)), max_size=300))
def test_positional_popcounts_match_naive_counts(pairs):
    groups, words = np.array(pairs, np.int64).reshape(-1, 2).T
    expected = [
        [(words[groups == g] >> bit & 1).sum() for bit in range(32)] for g in range(4)
    ]
    assert positional_popcounts(groups, words.astype(np.uint32), 4).tolist() == expected


def brute_force_audit(rows, names):
    for partition in {lang or "" for lang, _, _ in rows}:
        docs = [
            ({name for name, failed in zip(names, fails) if failed}, good)
            for lang, fails, good in rows
            if (lang or "") == partition
        ]
        steps, total_removed = [], dict.fromkeys(names, 0)
        for order in permutations(names):
            remaining = docs
            for step, name in enumerate(order, start=1):
                removed = [good for failed, good in remaining if name in failed]
                remaining = [doc for doc in remaining if name not in doc[0]]
                failing = [failed for failed, _ in docs if name in failed]
                counts = (
                    len(removed),
                    len(failing) - len(removed),
                    failing.count({name}),
                )
                steps.append(
                    (
                        name,
                        "".join(order),
                        step,
                        len(remaining),
                        *counts,
                        removed.count(True),
                    )
                )
                total_removed[name] += len(removed)
        yield from ((partition, *rest, total_removed[name]) for name, *rest in steps)


def run_audit(docs, names):
    failures = {name: F.col("fails")[i] for i, name in enumerate(names)}
    survivors = SubsetSurvivors.count(
        docs, failures, F.col("lang"), {"good": F.col("good")}
    )
    return order_report(survivors)


@pytest.mark.parametrize("names", ["A", "XYZ", "ABCDE"])
def test_report_matches_brute_force(spark, names):
    rng = random.Random(len(names))
    outcomes = [True, False, False, None]
    langs = rng.choices(["en"] * 6 + ["fr", "", None], k=900)
    rows = [(lang, rng.choices(outcomes, k=5), rng.choice(outcomes)) for lang in langs]
    rows.append(("alone", [True] * 5, None))
    docs = (
        make_df(spark, SCHEMA, *rows)
        .selectExpr("*", "1 AS part", "2 AS word")
        .repartition(3)
    )
    assert sorted(to_sorted_tuples(run_audit(docs, names))) == sorted(
        brute_force_audit(rows, names)
    )


def test_audit_handles_empty_input_and_rejects_six_filters(spark):
    assert run_audit(make_df(spark, SCHEMA), "ABCDE").collect() == []
    with pytest.raises(ValueError, match="1 to 5 filters"):
        run_audit(make_df(spark, SCHEMA), "ABCDEF")


def test_copy_flag_marks_duplicates_with_larger_id(spark, shuffled_joins):
    rows = [
        (1, "a", False),
        (1, "a", False),
        (2, "a", True),
        (2, "a", True),
        (None, "a", False),
    ]
    rows += [(3, None, False), (4, None, False), (5, "b", False)]
    rows += [(n, "hot", n > 100) for n in range(100, 3_000)]
    docs = make_df(spark, "doc_id long, key string, first boolean", *rows).selectExpr(
        "*", "0 AS id"
    )
    flagged = with_copy_flag(docs, "key").collect()
    assert len(flagged) == len(rows) and all(
        row.is_copy == row.first for row in flagged
    )


def test_filter_interactions_match_sql_on_boundary_cases(spark, tmp_path):
    words = make_unique_words("w", 100)
    texts = [
        None,
        "",
        None,
        " \t\n",
        "A" * 10 + "é" * 90,
        "A" * 11 + "😀" * 89,
        "É" * 50,
        "a|b",
    ]
    texts += map(
        " ".join, (words, words[:99], words[:80] + words[:20], words[:79] + words[:21])
    )
    texts += ["\x0b".join(words), "\N{NO-BREAK SPACE}".join(words), " ".join(words)]
    texts += [" ".join(make_unique_words("long", 300_000)) + " #"]
    docs = [(n, text, [None, "", "en"][n % 3], n) for n, text in enumerate(texts)]
    labels = [(0, 1, 0), (1, None, 1), (4, 2, None), (7, 1, 1), (99, 1, 1)]
    tables = {
        "documents": make_arrow_table(
            "doc_id long, text string, lang string, counts long", docs
        ),
        "labels": make_arrow_table("doc_id long, quality int, toxic int", labels),
    }
    for name, table in tables.items():
        pq.write_table(table, tmp_path / f"{name}.parquet")
    expected = run_duckdb(str(tmp_path), queries_sql.FILTER_INTERACTIONS)
    assert_tables_equal(queries.filter_interactions(spark, str(tmp_path)), expected)
