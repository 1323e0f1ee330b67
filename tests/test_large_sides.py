"""Jobs give the same rows when a join side is too large to broadcast."""

import os

import pytest

from ledgerlens.operators import common, portfolio, quality
from ledgerlens.operators import maintenance as changes
from ledgerlens.plans import analytics, maintenance
from tests.helpers import assert_same, rows_of

JOBS = [
    analytics.holdings_all_users_job, analytics.holdings_rollup_all_users_job, maintenance.check_foreign_keys_job,
    maintenance.check_unique_job, maintenance.intake_rejections_job, maintenance.account_deletion_job,
]


@pytest.mark.parametrize("job", JOBS)
def test_large_sides_give_the_same_rows(spark, monkeypatch, job):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    want = rows_of(job(spark, root))
    for module in [common, portfolio, quality, changes]:
        monkeypatch.setattr(module, "is_small", lambda df, max_rows=0: False)
    assert_same(rows_of(job(spark, root)), want, ordered=False)
