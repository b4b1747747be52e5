import math

from pyspark.sql import functions as F

from panelspark.functions import parse_period, parse_value, pct_change, ratio, round2, share_text


def _one(spark, expr, values, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"x {dtype}")
    return [r[0] for r in df.select(expr(F.col("x"))).collect()]


def test_parse_period_accepts_whole_numbers_only(spark):
    got = _one(spark, parse_period, ["2020", " 2020.0 ", "2020.5", "2022Q1", "YR2019", "", None, "\t2001\t", "2020."])
    assert got == [2020, 2020, None, None, None, None, None, 2001, 2020]


def test_parse_value_accepts_finite_decimals(spark):
    texts = ["12.5", " 12.5 ", "abc", "NaN", "1d", "n/a", "", None, "-3e2", "1e999", "+.5", "Infinity"]
    got = _one(spark, parse_value, texts)
    assert got == [12.5, 12.5, None, None, None, None, None, None, -300.0, None, 0.5, None]


def test_round2_is_half_even_on_the_binary_value(spark):
    got = _one(spark, round2, [0.125, 0.545, 0.575, 1.015, -0.125, 2.5e-3], "double")
    assert got == [0.12, 0.55, 0.57, 1.01, -0.12, 0.0]


def test_ratio_and_pct_change_give_null_for_a_zero_base(spark):
    df = spark.createDataFrame([(10.0, 2.0), (1.0, 0.0), (None, 4.0), (0.0, 0.0)], "a double, b double")
    rows = df.select(ratio(F.col("a"), F.col("b")), pct_change(F.col("b"), F.col("a"))).collect()
    assert rows[0][0] == 5.0 and rows[0][1] == 400.0
    assert rows[1][0] is None and rows[1][1] is None
    assert rows[2][0] is None and rows[2][1] is None
    assert rows[3][0] is None and rows[3][1] is None


def test_share_text_has_two_decimals_or_the_no_data_text(spark):
    got = _one(spark, lambda c: share_text(c, "none"), [12.5, 0.125, 100.0, None, 86.7724], "double")
    assert got == ["12.50%", "0.12%", "100.00%", "none", "86.77%"]
    assert not math.isnan(0.0)


def test_default_period_range_ends_with_the_last_completed_year():
    import datetime

    from panelspark.functions import default_period_range

    assert default_period_range(datetime.date(2027, 1, 10)) == (2000, 2026)
    assert default_period_range(datetime.datetime(2026, 12, 31, 23, 59)) == (2000, 2025)
