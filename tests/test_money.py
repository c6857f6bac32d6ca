from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from jobmarket.functions.money import POLICIES, CurrencyPolicy, salary_range_label
from jobmarket.functions.ratios import percentage
from tests.builders import make_df, money


@pytest.mark.parametrize(
    ("amount", "currency", "lenient", "extremes", "strict", "curated"),
    [
        (1000, "USD", 1000, 1000, 1000, 1000),
        (5_000_000, "UZS", 400, 400, 400, 390.62),
        (1000, "EUR", 1080, 1000, None, 1080),
        (1000, "RUB", 1000, 1000, None, None),
        (1000, "uzs", 1000, 1000, None, None),
        (1000, None, 1000, 1000, None, None),
        (None, "USD", None, None, None, None),
    ],
)
def test_converts_to_usd_per_policy(
    spark, amount, currency, lenient, extremes, strict, curated
):
    df = make_df(
        spark, "amount DECIMAL(18,2), currency STRING", [(money(amount), currency)]
    )
    converted = df.select(*(policy.to_usd("amount") for policy in POLICIES)).first()
    assert list(converted) == [
        money(usd) for usd in (lenient, extremes, strict, curated)
    ]


def test_custom_rate_supports_repeating_decimals(spark):
    policy = CurrencyPolicy("roubles", {"RUB": 1 / Decimal(90)}, to_cents=True)
    df = make_df(spark, "pay DECIMAL(18,2), code STRING", [(money(100_000), "RUB")])
    assert df.select(policy.to_usd("pay", "code")).first()[0] == money(1111.11)


def test_rejects_sql_injection_in_currency_code():
    with pytest.raises(ValueError, match="not a currency code"):
        CurrencyPolicy("broken", {"' OR '": Decimal(1)})


@pytest.mark.parametrize(
    ("low", "high", "label"),
    [
        (312.5, 937.5, "$312 – $938"),
        (0, 12_345_678, "$0 – $12345678"),
        (500, None, "Not disclosed"),
        (None, 500, "Not disclosed"),
    ],
)
def test_range_label_requires_both_bounds(spark, low, high, label):
    df = make_df(
        spark, "low DECIMAL(18,2), high DECIMAL(18,2)", [(money(low), money(high))]
    )
    assert df.select(salary_range_label("low", "high")).first()[0] == label


@pytest.mark.parametrize(
    ("part", "whole", "decimals", "expected"),
    [
        (9, 71, 2, 12.68),
        (247, 2000, 1, 12.4),
        (249, 2000, 1, 12.4),
        (249 * 10**9 + 1, 2000 * 10**9, 1, 12.5),
        (0, 0, 1, None),
    ],
)
def test_percentage_rounds_half_to_even(spark, part, whole, decimals, expected):
    df = make_df(spark, "part BIGINT, whole BIGINT", [(part, whole)])
    assert (
        df.select(percentage(F.col("part"), F.col("whole"), decimals)).first()[0]
        == expected
    )
