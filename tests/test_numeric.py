"""Rounding and elapsed-day rules."""

from __future__ import annotations

from datetime import datetime

import duckdb
import numpy as np
from pyspark.sql import functions as F

from tillsight.functions.numeric import elapsed_days, round_half_away, round_half_even, round_money

VALUES = [2.675, 0.15, 1.005, -2.5, 0.285, 1.82625, 12.25, -0.125, 1e-9, 123456.785]


def test_half_away_matches_sql_engine_rounding_of_doubles(spark):
    df = spark.createDataFrame([(v,) for v in VALUES], "x double")
    for digits in (0, 1, 2, 4):
        got = [r[0] for r in df.select(round_half_away(F.col("x"), digits)).collect()]
        want = [duckdb.sql(f"select round({v}::double, {digits})").fetchall()[0][0] for v in VALUES]
        assert got == want, digits


def test_half_even_matches_numpy(spark):
    df = spark.createDataFrame([(v,) for v in VALUES], "x double")
    for digits in (1, 2, 4):
        got = [r[0] for r in df.select(round_half_even(F.col("x"), digits)).collect()]
        assert got == [float(np.round(v, digits)) for v in VALUES], digits


def test_money_rounds_the_decimal_amount(spark):
    df = spark.createDataFrame([(0.285,), (471.875,), (-0.005,)], "x double")
    assert [r[0] for r in df.select(round_money(F.col("x"), 2)).collect()] == [0.29, 471.88, -0.01]


def test_elapsed_days_are_whole_24_hour_periods(spark):
    df = spark.createDataFrame([(datetime(2020, 6, 29, 23, 0), datetime(2020, 6, 30, 9, 0)),
                                (datetime(2020, 4, 1, 9, 0), datetime(2020, 6, 30, 9, 0))],
                               "a timestamp_ntz, b timestamp_ntz")
    assert [r[0] for r in df.select(elapsed_days(F.col("a"), F.col("b"))).collect()] == [0, 90]
