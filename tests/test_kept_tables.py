"""Tables that several results start from are worked out once and read back."""

import datetime as dt
import os

from lendhouse.operators.marts import mart_changes
from lendhouse.plans import corrections, queries
from lendhouse.plans.lending import Lending
from lendhouse.plans.loading import monthly_marts
from lendhouse.schemas import FEED_ORDER, HISTORY_TABLES
from lendhouse.sources.feeds import Feeds
from lendhouse.sources.store import shared_work_dir
from lendhouse.testing import diff_rows


def feeds_read(frame):
    return {part for path in frame.inputFiles() for part in path.split("/") if part in {f"{n}.parquet" for n in FEED_ORDER}}


def test_replay_judges_each_table_once(spark, sf0001):
    root = shared_work_dir(spark, "test-kept-replay")
    corrections.quarantine_replay(spark, Feeds.read(spark, sf0001), root)
    assert {n: len(os.listdir(f"{root}/judged/{n}")) for n in FEED_ORDER} == dict.fromkeys(FEED_ORDER, 1)


def test_risk_is_scored_from_stored_features(spark, sf0001):
    assert feeds_read(queries.overdue_risk_scoring(spark, sf0001)) == set()


def test_both_refreshes_use_one_set_of_detail_tables(spark, sf0001):
    root, days = shared_work_dir(spark, "test-kept-marts"), (dt.datetime(2024, 3, 1), dt.datetime(2024, 9, 1))
    found = queries.mart_refresh_diff(spark, sf0001, *days, folder=root).collect()
    sides = []
    for day in days:
        lend = Lending(Feeds.read(spark, sf0001).up_to(day))
        sides.append(monthly_marts({n: lend.scd2(n) if n in HISTORY_TABLES else lend.dds(n) for n in FEED_ORDER}, day))
    expected = [r for n in sides[0] for r in mart_changes(n, sides[0][n], sides[1][n]).collect()]
    assert found and not diff_rows(found, expected)
    assert {n: len(os.listdir(f"{root}/detail/{n}")) for n in FEED_ORDER} == dict.fromkeys(FEED_ORDER, 1)


def test_latest_states_judge_each_table_once(spark, sf0001):
    root = shared_work_dir(spark, "test-kept-latest")
    queries.latest_state_load(spark, sf0001, root)
    assert {n: len(os.listdir(f"{root}/judged/judged/{n}")) for n in ("applications", "loans")} == {"applications": 1, "loans": 1}


def test_credit_history_reads_stored_detail_tables(spark, sf0001):
    assert feeds_read(queries.application_credit_history(spark, sf0001)) == set()
