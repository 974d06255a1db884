"""Retention and wallet share against plain SQL."""

import os
import re

import pytest

from tests.conftest import data_root, duck_for
from tests.helpers import assert_same_rows
from tillroll import jobs
from tillroll.plans import loyalty


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01"])
@pytest.mark.parametrize("job, sql", [(jobs.merchant_retention, loyalty.MERCHANT_RETENTION_SQL),
                                      (jobs.customer_wallet_share, loyalty.CUSTOMER_WALLET_SHARE_SQL)])
def test_matches_sql(spark, folder, job, sql):
    path = os.path.join(data_root(), folder)
    got, expected = job(spark, path), duck_for(path).sql(sql)
    assert got.columns == expected.columns
    assert_same_rows(got.collect(), expected.fetchall())
