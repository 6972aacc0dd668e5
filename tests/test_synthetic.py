"""Synthetic rows: stable for each key, evenly spread, and with distinct codes."""

import pytest

from sluice.plans import synthetic
from sluice.sources.stored import read_stored
from sluice.sources.tables import read_table


@pytest.mark.parametrize("seed", [1, 99])
def test_customers_spread_evenly_over_states(spark, sf001, tmp_path, seed):
    total = read_table(spark, sf001, "customer").count()
    counts = {r.state: r.customers for r in synthetic.customers_by_state(spark, sf001, seed, str(tmp_path / "c")).collect()}
    assert sum(counts.values()) == total and set(counts) <= set(synthetic.STATES) and len(set(synthetic.STATES)) == 50
    assert all(abs(counts.get(s, 0) - total / 50) <= 6 * (total / 50) ** 0.5 + 6 for s in synthetic.STATES)
    stored = read_stored(spark, str(tmp_path / "c"))
    assert stored.columns == ["customer_id", "first_name", "last_name", "phone_no", "email", "state"]
    assert stored.select("email").distinct().count() == total


def test_rows_depend_on_seed_and_key_only(spark):
    for make in (synthetic.synthetic_customers, synthetic.synthetic_catalogue):
        few = {r[0]: r for r in make(spark.range(100).repartition(7)).collect()}
        many = {r[0]: r for r in make(spark.range(1000, -1000, -1).coalesce(1)).collect()}
        assert all(many[k] == row for k, row in few.items())
        assert make(spark.range(100), seed=2).exceptAll(make(spark.range(100))).count() == 100


def test_promotion_codes_are_distinct(spark, odd):
    keys = spark.range(-50_000, 50_000).union(spark.range(2 ** 62, 2 ** 62 + 50_000))
    made = synthetic.synthetic_catalogue(keys)
    assert made.selectExpr("split(promotioncode, '-')[1] code").distinct().count() == 150_000
    plan = made._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan
    products = synthetic.synthetic_products(spark, odd)
    assert products.count() == read_table(spark, odd, "part").count()
    assert products.filter(" or ".join(f"{c} is null" for c in products.columns) + " or price < 1").isEmpty()
