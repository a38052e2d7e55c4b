"""Every job that has reference SQL returns the same rows as DuckDB running it."""

import pytest

from goldsmith.plans import jobs, silver
from goldsmith.plans.sql import available, reference_sql
from tests.reference import assert_same_rows

BUILDING_BLOCKS = {"silver_" + t for t in ("students", "courses", "enrollments", "grades", "customers", "products",
                                          "invoices", "invoice_items", "payments", "activities")}
QUERIES = [n for n in available() if n not in BUILDING_BLOCKS]


def job(name):
    return getattr(jobs, name, None) or getattr(silver, name)


@pytest.mark.parametrize("name", QUERIES)
def test_small_scale(spark, small_dir, name):
    assert_same_rows(job(name)(spark, small_dir), small_dir, reference_sql(name))


@pytest.mark.parametrize("name", QUERIES)
def test_odd_rows(spark, odd_dir, name):
    assert_same_rows(job(name)(spark, odd_dir), odd_dir, reference_sql(name))
