"""Jobs without reference SQL: approximations within their stated tolerance, write jobs by their laws."""

import math

import numpy as np
import pytest

from compare import data_dir, diff
from marketlake.plans import queries


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_names_per_category_approx_within_five_percent(spark, scale):
    exact = {r.category_key: r for r in queries.category_analysis(spark, data_dir(scale)).collect()}
    approx = {r.category_key: r for r in queries.names_per_category_approx(spark, data_dir(scale)).collect()}
    assert set(exact) == set(approx) == set(range(1, 9))
    for k, e in exact.items():
        a = approx[k]
        assert (a.category_name, a.sort_order) == (e.category_name, e.sort_order)
        assert abs(a.names - e.names) <= math.ceil(0.05 * e.names)
        assert e.names != 0 or a.names == 0


def test_gold_build_counts_match_the_gold_frames(spark):
    tables = data_dir("sf0.001")
    written = {(r.run_date, r.table_name): r.row_count for r in queries.gold_build(spark, tables).collect()}
    fact = queries.fact_prices(spark, tables).groupBy("run_date").count().collect()
    assert {d: c for (d, t), c in written.items() if t == "fact_crypto_prices"} == {r.run_date: r["count"] for r in fact}
    assert all(c == 8 for (d, t), c in written.items() if t == "dim_category")
    assert all(c == 9 for (d, t), c in written.items() if t == "dim_platform")
