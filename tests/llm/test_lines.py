"""Tests for common line removal against a pure Python reference implementation."""

import random
import re
from collections import Counter

import pytest

from tablecast.llm.lines import drop_common_lines
from tests.helpers import make_df, get_physical_plan

SCHEMA = "doc_id long, text string"


def key(line):
    return re.sub(
        "[A-Z]", lambda match: match[0].lower(), line.strip(" \t\n\x0b\x0c\r")
    )


def brute_force_remove_common_lines(rows, min_documents, min_chars=1):
    doc_freqs = Counter(
        k for _, text in set(rows) for k in set(map(key, (text or "").split("\n")))
    )
    common = {
        k
        for k, count in doc_freqs.items()
        if count >= min_documents and len(k) >= min_chars
    }
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        dropped = tuple(i for i, line in enumerate(lines) if key(line) in common)
        cleaned = "\n".join(line for line in lines if key(line) not in common)
        yield doc_id, text, None if text is None else cleaned, len(lines), dropped


def assert_equals_brute_force(spark, rows, **options):
    result = drop_common_lines(
        make_df(spark, SCHEMA, *rows).repartition(3), **options
    ).collect()
    actual = [
        (doc_id, text, *cleaned[:2], tuple(cleaned.dropped))
        for doc_id, text, cleaned in result
    ]
    assert Counter(actual) == Counter(brute_force_remove_common_lines(rows, **options))


@pytest.mark.parametrize(("min_documents", "min_chars"), [(9, 1), (4, 3), (1, 0)])
def test_random_lines_match_brute_force(
    spark, shuffled_joins, min_documents, min_chars
):
    rng = random.Random(min_documents)
    chars = [
        "a",
        "A",
        "é",
        "É",
        "İ",
        "😀",
        " ",
        "\t",
        "\r",
        "\x0b",
        "\x1f",
        "\N{NO-BREAK SPACE}",
    ]
    lines = ["".join(rng.choices(chars, k=rng.randint(0, 3))) for _ in range(2_000)]
    rows = [(n, "\n".join(rng.sample(lines, rng.randint(0, 12)))) for n in range(300)]
    assert_equals_brute_force(
        spark, rows, min_documents=min_documents, min_chars=min_chars
    )


def test_document_frequency_counts_each_document_once(spark):
    rows = [(1, "echo\necho\necho"), (2, "twin"), (2, "twin"), (2, "twin")]
    rows += [
        (3, "Menu\nfirst"),
        (3, " menu \r\nsecond"),
        (None, "third\nMENU\n"),
        (4, "menu"),
    ]
    rows += [(5, None), (6, ""), (7, "\n\n"), (None, None)]
    assert_equals_brute_force(spark, rows, min_documents=3)
    cleaned = {
        text: result for _, text, result, *_ in brute_force_remove_common_lines(rows, 3)
    }
    assert (cleaned["twin"], cleaned["third\nMENU\n"], cleaned["menu"]) == (
        "twin",
        "third\n",
        "",
    )


def test_handles_high_frequency_line_and_very_long_texts(spark):
    long_text = "\n".join(f"line {n}\nAccept cookies" for n in range(100_000))
    rows = [(n, f"own {n}\naccept cookies") for n in range(5_000)]
    assert_equals_brute_force(
        spark, [*rows, (-1, long_text), (-2, "Ä" * 2_000_000)], min_documents=10
    )


def test_preserves_other_columns_and_uses_no_python_udfs(spark):
    docs = make_df(spark, SCHEMA, (1, "a\nb"), (2, "a"))
    docs = docs.selectExpr("*", "1 doc", "2 dropped", "3 `row.x`", "4 lines", "5 out")
    result = drop_common_lines(docs, output_col="out", min_documents=2)
    assert result.columns == docs.columns
    assert sorted((*row[:-1], row.out.text) for row in result.collect()) == [
        (1, "a\nb", 1, 2, 3, 4, "b"),
        (2, "a", 1, 2, 3, 4, ""),
    ]
    assert not re.search("Python|Arrow|Pandas|ExistingRDD", get_physical_plan(result))


def test_empty_input_returns_no_rows(spark):
    assert drop_common_lines(make_df(spark, SCHEMA)).collect() == []
