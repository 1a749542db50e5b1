"""Per-step statistics for every filter ordering, derived from the subset survivor counts."""

from __future__ import annotations

from itertools import permutations
from math import factorial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablecast.functions.literals import typed_literal
from tablecast.llm.filter_audit.survival import SubsetSurvivors

_STEPS_SCHEMA = (
    "array<struct<filter_order: string, step: int, place: int, own: int, earlier: int>>"
)


def order_report(survivors: SubsetSurvivors, separator: str = "") -> DataFrame:
    """Return one row of document counts per ``part``, ``filter_order`` and 1-based ``step``.

    - ``kept`` and ``removed``: documents remaining after this step, and removed by it.
    - ``redundant``: documents that fail this filter but were removed by an earlier step.
    - ``unique_fails``: documents that fail only this filter.
    - ``<label>_lost``: documents with that label removed by this step.
    - ``shapley``: this filter's removals summed over all orderings. Divide by the number of
      orderings to get its Shapley value, the share of all removals attributed to it.

    ``filter_order`` is the filter names joined by ``separator``. Documents are not scanned again.
    """
    filter_count = len(survivors.filters)
    filter_mask = F.col("own")
    prior_mask = F.col("earlier")
    by_subset = F.sort_array(F.collect_list(F.struct("subset", "survivors")))[
        "survivors"
    ]
    parts_df = survivors.table.groupBy("part").agg(by_subset.alias("by_subset"))
    parts_df = parts_df.withColumn(
        "credits",
        F.array(*[_shapley_contribution(i, filter_count) for i in range(filter_count)]),
    )
    steps_df = parts_df.select(
        "*",
        F.inline(
            typed_literal(
                _build_filter_steps(survivors.filters, separator), _STEPS_SCHEMA
            )
        ),
    )
    return steps_df.select(
        "part",
        "filter_order",
        "step",
        F.col("by_subset")[prior_mask + filter_mask][0].alias("kept"),
        _removed_count(prior_mask, filter_mask).alias("removed"),
        (
            _removed_count(0, filter_mask) - _removed_count(prior_mask, filter_mask)
        ).alias("redundant"),
        _removed_count(2**filter_count - 1 - filter_mask, filter_mask).alias(
            "unique_fails"
        ),
        *[
            _removed_count(prior_mask, filter_mask, label_index).alias(f"{name}_lost")
            for label_index, name in enumerate(survivors.labels, start=1)
        ],
        F.col("credits")[F.col("place")].alias("shapley"),
    )


def _build_filter_steps(filters: tuple[str, ...], separator: str) -> list[dict]:
    """List the steps of every filter ordering.

    ``place`` is the filter's index, ``own`` its bitmask and ``earlier`` the mask of prior filters.
    """
    return [
        {
            "filter_order": separator.join(filters[i] for i in order),
            "step": step_index + 1,
            "place": filter_index,
            "own": 2**filter_index,
            "earlier": sum(2**i for i in order[:step_index]),
        }
        for order in permutations(range(len(filters)))
        for step_index, filter_index in enumerate(order)
    ]


def _removed_count(
    prior_mask: Column | int, filter_mask: Column | int, label_index: int = 0
) -> Column:
    by_subset = F.col("by_subset")
    return (
        by_subset[prior_mask][label_index]
        - by_subset[prior_mask + filter_mask][label_index]
    )


def _shapley_contribution(filter_index: int, filter_count: int) -> Column:
    """Sum a filter's removals after each subset of the others, weighted by number of orderings."""
    prior_subsets = (
        subset for subset in range(2**filter_count) if not subset >> filter_index & 1
    )
    return sum(
        factorial(subset.bit_count())
        * factorial(filter_count - 1 - subset.bit_count())
        * _removed_count(subset, 2**filter_index)
        for subset in prior_subsets
    )
