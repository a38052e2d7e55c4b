"""The history of a table that comes whole each time."""

from datetime import date

import pytest

from goldsmith.plans.history import apply_snapshot
from goldsmith.sources.tables import Lake

DAYS = [date(2024, 1, d) for d in (1, 2, 3, 4)]
# Made-up lists: 1 changes and changes back, 2 goes and returns, 3 comes late, 4 never changes.
LISTS = [[(1, "a", None), (2, "b", 1.0), (4, "x", None)], [(1, "A", None), (4, "x", None)], [(1, "a", None), (2, "b", 1.0), (3, "c", 2.0), (4, "x", None)],
         [(1, "a", None), (2, "b", 1.5), (3, "c", 2.0), (4, "x", None)]]


def test_any_earlier_delivery_can_be_read(spark, tmp_path):
    lake = Lake(str(tmp_path))
    apply = lambda day, rows: apply_snapshot(spark, lake, "people", spark.createDataFrame(rows, "id long, name string, score double"), "id", day)
    for day, rows in zip(DAYS, LISTS):
        history = apply(day, rows)
    for day, rows in zip(DAYS, LISTS):
        at = history.where(f"valid_from <= '{day}' AND (valid_to IS NULL OR valid_to > '{day}')").select("id", "name", "score")
        assert sorted(map(tuple, at.collect())) == rows
    versions = sorted((r.id, r.version, r.valid_from.day, r.valid_to and r.valid_to.day, r.is_current) for r in history.collect())
    assert versions == [(1, 1, 1, 2, False), (1, 2, 2, 3, False), (1, 3, 3, None, True), (2, 1, 1, 2, False), (2, 2, 3, 4, False),
                        (2, 3, 4, None, True), (3, 1, 3, None, True), (4, 1, 1, None, True)]
    before = sorted(history.collect(), key=str)
    assert sorted(apply(DAYS[-1], LISTS[-1]).collect(), key=str) == before
    with pytest.raises(ValueError, match="after"):
        apply(DAYS[0], LISTS[0])
