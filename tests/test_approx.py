"""Approximate metrics within their allowed error of the exact values."""

import bisect

import pytest

from ledgerlake import jobs
from tests.conftest import need


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_quantiles_within_rank_error(spark, data_dir, sf):
    folder = need(data_dir, sf)
    amounts = {}
    for r in jobs.silver_transactions(spark, folder).select("merchant_category", "amount").collect():
        amounts.setdefault(r.merchant_category, []).append(r.amount)
    got = {r.merchant_category: r for r in jobs.approx_amount_quantiles(spark, folder).collect()}
    assert got.keys() == amounts.keys()
    for cat, values in amounts.items():
        values.sort()
        n = len(values)
        row = got[cat]
        assert row.n == n
        for q, v in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            assert v in values
            below = bisect.bisect_left(values, v)
            at_most = bisect.bisect_right(values, v)
            assert below <= (q + 0.01) * n and at_most >= (q - 0.01) * n, (cat, q)


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_distinct_estimates_within_five_percent(spark, data_dir, sf):
    folder = need(data_dir, sf)
    rows = jobs.silver_transactions(spark, folder).select("partition_date", "account_id", "merchant_category", "merchant_name").collect()
    accounts, merchants, counts = {}, {}, {}
    for r in rows:
        accounts.setdefault(r.partition_date, set()).add(r.account_id)
        counts[r.partition_date] = counts.get(r.partition_date, 0) + 1
        if r.merchant_name is not None:
            merchants.setdefault(r.merchant_category, set()).add(r.merchant_name)
    for r in jobs.approx_daily_active_accounts(spark, folder).collect():
        exact = len(accounts[r.partition_date])
        assert r.transactions == counts[r.partition_date]
        assert abs(r.active_accounts - exact) <= 0.05 * exact
    got = {r.merchant_category: r for r in jobs.approx_distinct_merchants(spark, folder).collect()}
    assert got.keys() == merchants.keys()
    for cat, names in merchants.items():
        assert abs(got[cat].merchants - len(names)) <= 0.05 * len(names)
