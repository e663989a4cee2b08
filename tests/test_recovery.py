"""Loads survive a stop between the data write and the bookmark write."""

import datetime as dt

import pytest

from ledgerloom.plans import staging
from ledgerloom.schemas import SOURCES
from ledgerloom.sources.tables import Sources
from ledgerloom.storage import Warehouse

AS_OF = dt.datetime(2025, 1, 1)


class Stop(Exception):
    pass


def staged_rows(wh):
    return sorted(
        (t, tuple(r)) for t in ("transactions", "analytic_accounts", "organizations", "synthetic_accounts")
        for r in wh.read(f"stg_{t}", SOURCES[staging.STAGING_SOURCES[t]]).collect())


def test_replay_after_stop_stages_nothing_twice(spark, small, monkeypatch):
    src = Sources(spark, small)
    clean = Warehouse(spark, label="t_clean")
    clean.seed_bookmarks(src.load_bookmarks)
    staging.stage_all(clean, src, AS_OF)

    crashed = Warehouse(spark, label="t_crash")
    crashed.seed_bookmarks(src.load_bookmarks)

    def stop(*args, **kwargs):
        raise Stop()

    with monkeypatch.context() as m:
        m.setattr(crashed, "set_bookmark", stop)
        with pytest.raises(Stop):
            staging.stage_all(crashed, src, AS_OF)
    rows = staging.stage_all(crashed, src, AS_OF)
    assert staged_rows(crashed) == staged_rows(clean)
    again = staging.stage_all(crashed, src, AS_OF)
    assert all(r["rows_staged"] == 0 for r in again)
    assert rows[0]["rows_staged"] == 0


def test_split_batches_stage_the_same_rows_as_one(spark, small):
    src = Sources(spark, small)
    one = Warehouse(spark, label="t_one")
    one.seed_bookmarks(src.load_bookmarks)
    staging.stage_all(one, src, AS_OF)
    two = Warehouse(spark, label="t_two")
    two.seed_bookmarks(src.load_bookmarks)
    staging.stage_all(two, src, dt.datetime(2024, 11, 1))
    staging.stage_all(two, src, AS_OF)
    assert staged_rows(one) == staged_rows(two)
