"""Every query with a DuckDB statement returns the same rows as that statement."""

import pytest

from lendhouse.plans import queries
from lendhouse.plans.reference_sql import REFERENCE_SQL, reference_sql_by_name
from lendhouse.testing import diff_rows, duckdb_rows

SQL = reference_sql_by_name()
# Queries checked on the table copy that holds nulls, repeated rows and repeated keys.
CORE = ["validate_borrowers", "validate_applications", "validate_loans", "dds_applications", "dds_loans",
        "scd2_borrowers", "scd2_borrowers_every_snapshot", "applications_monthly", "loans_monthly",
        "clients_monthly", "stage_rejects_quarantine", "check_foreign_keys"]


def _check(spark, root, name):
    df = getattr(queries, name)(spark, root)
    cols, expected = duckdb_rows(root, SQL[name])
    assert df.columns == cols
    d = diff_rows(df.collect(), expected)
    assert not d, d


@pytest.mark.parametrize("name", sorted(REFERENCE_SQL))
def test_matches_reference_sql(spark, sf0001, name):
    _check(spark, sf0001, name)


@pytest.mark.parametrize("name", CORE)
def test_matches_reference_sql_on_odd_rows(spark, odd_dir, name):
    _check(spark, odd_dir, name)
