"""Exact half-up rounding agrees with decimal arithmetic on arbitrary integer ratios."""

from __future__ import annotations

from decimal import ROUND_HALF_UP, Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from lumbung.functions.rounding import ratio_half_up, ratio_half_up_decimal


def expected(n: int, d: int, digits: int, scale: int) -> Decimal:
    value = (Decimal(n) / Decimal(10**scale)) / Decimal(d)
    return value.quantize(Decimal(1).scaleb(-digits), rounding=ROUND_HALF_UP)


@settings(max_examples=20, deadline=None)
@given(
    st.lists(
        st.tuples(st.integers(-(10**12), 10**12), st.integers(1, 10**9)), min_size=1, max_size=200
    ),
    st.sampled_from([(2, 0), (3, 3), (2, 1), (6, 2)]),
)
def test_ratio_half_up_matches_decimal(spark, pairs, shape):
    digits, scale = shape
    df = spark.createDataFrame(pairs, "n long, d long")
    # The numerator as an exact decimal of the given scale, as decimal sums arrive.
    num = (F.col("n").cast("decimal(38,0)") / F.lit(10**scale)).cast(f"decimal(38,{scale})")
    out = df.select(
        "n", "d",
        ratio_half_up(num, F.col("d"), digits, num_scale=scale).alias("r"),
        ratio_half_up_decimal(num, F.col("d"), digits, num_scale=scale).alias("q"),
    ).collect()
    for row in out:
        want = expected(row["n"], row["d"], digits, scale)
        assert row["q"] == want
        assert row["r"] == float(want)
