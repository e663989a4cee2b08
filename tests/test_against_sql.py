"""Each job's result equals a plain-SQL statement of it run by DuckDB."""

import pytest

from ledgerloom.plans import (
    history,
    oracles,
)
from tests.compare import assert_same


def test_scd2_in_monthly_batches_equals_rebuild(spark, small):
    assert_same(history.scd2_incremental_batches(spark, small), oracles.ACCOUNT_SCD2_HISTORY, small)
