"""Properties: results ignore row order and partitioning, a keyed run equals
separate runs per key, shares add up to 100 and forecast bounds are ordered."""

import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from lines import line, lines_df
from ledgerlens.operators import describe as D
from ledgerlens.operators import forecast as FC
from ledgerlens.operators import monthly as M

AMOUNTS = st.one_of(st.none(), st.integers(-5000, 50000).map(lambda c: c / 100.0))
ROWS = st.lists(st.tuples(st.integers(1, 12), AMOUNTS, st.integers(0, 30), st.sampled_from(["1", "2", "3"]),
                          st.sampled_from(["AP01", "AP01 ", "SB01", None])), min_size=1, max_size=60)
SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))


def build(spark, rows):
    return lines_df(spark, [line(month=m, amount=a, invoice_id=f"001-{m:03d}-{i}", client=c, category=cat,
                                 line_no=i) for m, a, i, c, cat in rows])


def _key(row):
    return tuple(str(x) for x in row)


def same(a, b):
    ra, rb = sorted(a.collect(), key=_key), sorted(b.collect(), key=_key)
    if len(ra) != len(rb):
        return False
    for x, y in zip(ra, rb):
        for u, v in zip(x, y):
            if isinstance(u, float) and isinstance(v, float):
                if not math.isclose(u, v, rel_tol=1e-9, abs_tol=1e-9):
                    return False
            elif u != v:
                return False
    return True


@SETTINGS
@given(rows=ROWS)
def test_order_and_partitions_do_not_matter(spark, rows):
    df = build(spark, rows)
    shuffled = build(spark, list(reversed(rows))).repartition(5)
    assert same(M.monthly_metrics(df), M.monthly_metrics(shuffled))
    assert same(M.monthly_quality(df), M.monthly_quality(shuffled))
    assert same(D.category_stats(df), D.category_stats(shuffled))


@SETTINGS
@given(rows=ROWS)
def test_keyed_run_equals_runs_per_key(spark, rows):
    df = build(spark, rows)
    keys = ["client", "year"]
    keyed = M.yearly_summary(M.monthly_metrics(df, keys), keys)
    for c in ("1", "2", "3"):
        alone = M.yearly_summary(M.monthly_metrics(df.where(F.col("client") == c)))
        assert same(keyed.where(F.col("client") == c).drop("client"), alone)


@SETTINGS
@given(rows=ROWS)
def test_shares_and_bounds(spark, rows):
    df = build(spark, rows)
    shares = D.category_share(df).collect()
    total = sum(r.total for r in shares)
    if shares and abs(total) > 1e-9:
        assert math.isclose(sum(r.share_pct for r in shares), 100.0, rel_tol=1e-6)
    for r in FC.forecast_revenue(FC.monthly_totals(df), 14).collect():
        assert 0 <= r.lower_bound <= r.forecast <= r.upper_bound
