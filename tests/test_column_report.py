"""The stored report of broken column constraints, on hand-worked rows."""

from lendhouse.plans import queries
from tests.builders import T0, feeds


def test_counts_are_stored_and_copies_count_once(spark, tmp_path):
    made = feeds(spark, credit_scores=[(1, 299, T0), (1, 299, T0), (2, None, T0), (3, 850, T0)], loan_types=[(1, "x" * 101, T0), (2, None, T0)])
    for name, table in made._tables.items():
        table.write.parquet(f"{tmp_path}/{name}.parquet")
    made.load_status.write.parquet(f"{tmp_path}/data_load_status.parquet")
    report = queries.check_columns(spark, str(tmp_path), f"{tmp_path}/out")
    found = {tuple(r)[:3]: r.violations for r in report.where("violations > 0").collect()}
    assert found == {("credit_scores", "score", "check"): 1, ("credit_scores", "score", "not_null"): 1,
                     ("loan_types", "typename", "max_length"): 1, ("loan_types", "typename", "not_null"): 1}
    assert spark.read.parquet(f"{tmp_path}/out/report").count() == report.count()
