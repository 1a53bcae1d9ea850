"""Queries compared with their DuckDB versions on the sf0.01 tables."""

import pytest

from rollfold.jobs import accounts, closing, shares


def test_monthly_profit_and_loss(spark, sf):
    """Ad spend against SQL, and every other part against the job or table that it sums up."""
    from tests.support import duck, same_rows
    rows = closing.monthly_profit_and_loss(spark, sf).collect()
    spend = [(r.month_start, r.product_line_id, r.spend_usd, r.unconverted_rows) for r in rows if r.spend_usd or r.unconverted_rows]
    ok, msg = same_rows(spend, [r for r in duck(sf, closing.MONTHLY_SPEND_SQL) if r[2] or r[3]], rel=1e-6)
    assert ok, msg
    partner = {}
    for r in shares.partner_settlement_monthly(spark, sf).collect():
        old = partner.get((r.month_start, r.product_line_id), (0, 0))
        partner[r.month_start, r.product_line_id] = old[0] + r.revenue, old[1] + r.payout
    assert len(rows) == len({(r.month_start, r.product_line_id) for r in rows})
    for r in rows:
        assert (r.revenue, r.partner_payout) == pytest.approx(partner.get((r.month_start, r.product_line_id), (0, 0)))
        assert r.profit == pytest.approx(r.revenue - r.partner_payout - r.spend_usd - r.commission)
    assert sum(r.commission for r in rows) == pytest.approx(duck(sf, "SELECT SUM(commission_amount) FROM commissions")[0][0])
