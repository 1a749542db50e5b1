"""Test that concurrent commits of saved answers neither lose nor duplicate rows."""

from threading import Barrier

import pytest
from tablecast.sources.tables import Table
from tests.helpers import to_sorted_tuples


def test_in_flight_part_is_committed_when_another_fails(spark, store):
    table = store.table("parts").create(spark.range(0).schema)
    barrier = Barrier(2, timeout=60)

    def build_part(index):
        barrier.wait()
        if index == 0:
            raise RuntimeError("planned outage")
        return spark.range(index, index + 1)

    with pytest.raises(RuntimeError, match="planned outage"):
        table.append_parts(build_part, 6, batch_id=7, at_once=2)
    assert to_sorted_tuples(table.read()) == [(1,)] and table.last_batch() == 7
