"""Exact quantiles: the search by counting equals sorting."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from trialframe.operators.profile import describe
from trialframe.operators.quantiles import exact_quantiles, values_at

SHARES = [0.0, 0.1, 0.25, 0.5, 0.75, 0.999, 1.0]


@pytest.mark.parametrize("kind", ["spread", "heavy", "constant", "extreme"])
def test_quantiles_equal_sorting(spark, kind):
    random = np.random.default_rng(3)
    spread = random.lognormal(0, 4, 30_001)
    values = {
        "spread": spread,
        # One value on half of all rows, with distinct values close above it.
        "heavy": np.where(random.random(30_001) < 0.5, 1.0, 1 + spread * 1e-6),
        "constant": np.full(30_001, 7.0),
        "extreme": np.concatenate([spread, [-np.inf, np.inf, -1e308, 1e308, 5e-324, 0.0]]),
    }[kind]
    df = spark.createDataFrame([(float(v),) for v in values] + [(None,)] * 9, "v double").repartition(5)
    for last_rows in (50, 100_000):
        places = sorted({0, 1, len(values) // 2, len(values) - 2, len(values) - 1})
        found = values_at(df, F.col("v"), places, len(values), last_rows)
        assert [found[p] for p in places] == list(np.sort(values)[places])
        if kind != "extreme":
            assert exact_quantiles(df, F.col("v"), SHARES, last_rows) == pytest.approx(list(np.quantile(values, SHARES)), rel=1e-12)


def test_quantiles_of_few_values(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (10.0,), (None,)], "v double")
    assert exact_quantiles(df, F.col("v"), [0.25, 0.5, 0.75]) == [1.75, 2.5, 4.75]
    assert exact_quantiles(df.where("v = 2"), F.col("v"), [0.25, 1.0]) == [2.0, 2.0]
    assert exact_quantiles(df.where("v IS NULL"), F.col("v"), [0.5]) == [None]


def test_nan_sorts_last(spark):
    df = spark.createDataFrame([(float("nan"),)] * 60 + [(float(i),) for i in range(200)], "v double")
    found = values_at(df, F.col("v"), [0, 199, 200, 259], 260, last_rows=10)
    assert (found[0], found[199]) == (0.0, 199.0)
    assert np.isnan(found[200]) and np.isnan(found[259])


def test_describe_many_distinct_values(spark):
    df = spark.range(200_001).select((F.col("id") * 7919 % 200_001).alias("v"))
    exact, near = describe(df, "v").first(), describe(df, "v", exact=False).first()
    assert (exact["q25"], exact["q50"], exact["q75"]) == (50_000, 100_000, 150_000)
    assert (exact["count"], exact["min"], exact["max"], exact["mean"]) == (200_001, 0, 200_000, 100_000)
    # The approximate form returns observed values within its rank error of 1 in 10,000.
    assert [near[q] for q in ("q25", "q50", "q75")] == pytest.approx([50_000, 100_000, 150_000], abs=21)
    assert near["count"] == exact["count"] and near["std"] == pytest.approx(exact["std"])
