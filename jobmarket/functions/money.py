"""Salary conversion to USD. Amounts stay decimal until reporting, so sums and ties are exact."""

from collections.abc import Mapping
from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

RATE_DECIMALS = 15
UNDISCLOSED_SALARY_LABEL = "Not disclosed"


@dataclass(frozen=True)
class CurrencyPolicy:
    """Fixed exchange rates and the fallback for currencies without a rate.

    Currency codes must match exactly. An unlisted or null currency yields null, or is treated as
    USD with ``unlisted_as_usd``. With ``to_cents`` the result is rounded half-even to two decimals.
    """

    name: str
    usd_per_unit: Mapping[str, Decimal]
    unlisted_as_usd: bool = False
    to_cents: bool = False

    def __post_init__(self) -> None:
        for code in self.usd_per_unit:
            if not code.isalnum():
                raise ValueError(f"{code!r} is not a currency code")

    def sql(self, amount: str, currency: str = "currency") -> str:
        """Return the conversion as a Spark SQL string for use in view definitions."""
        rate_cases = " ".join(
            f"WHEN '{code}' THEN {round(Decimal(rate), RATE_DECIMALS).normalize():f}BD"
            for code, rate in {**self.usd_per_unit, "USD": 1}.items()
        )
        default_rate = "1BD" if self.unlisted_as_usd else "NULL"
        usd_expr = f"({amount} * CASE {currency} {rate_cases} ELSE {default_rate} END)"
        return f"bround({usd_expr}, 2)" if self.to_cents else usd_expr

    def to_usd(self, amount: str, currency: str = "currency") -> Column:
        return F.expr(self.sql(amount, currency))


# USD per currency unit. The dashboard views and the analysis use different UZS rates.
EUR = Decimal("1.08")
UZS_TO_USD_VIEWS = 1 / Decimal(12_500)
UZS_TO_USD_ANALYSIS = 1 / Decimal(12_800)

LENIENT_POLICY = CurrencyPolicy(
    "lenient", {"UZS": UZS_TO_USD_VIEWS, "EUR": EUR}, unlisted_as_usd=True
)
EXTREMES_POLICY = CurrencyPolicy(
    "extremes", {"UZS": UZS_TO_USD_VIEWS}, unlisted_as_usd=True
)
STRICT_POLICY = CurrencyPolicy("strict", {"UZS": UZS_TO_USD_VIEWS})
CURATED_POLICY = CurrencyPolicy(
    "curated", {"UZS": UZS_TO_USD_ANALYSIS, "EUR": EUR}, to_cents=True
)

POLICIES = (LENIENT_POLICY, EXTREMES_POLICY, STRICT_POLICY, CURATED_POLICY)


def salary_range_label(min_usd: Column | str, max_usd: Column | str) -> Column:
    """Format a tooltip like ``$312 – $938``, rounded half-even. Both bounds are required."""
    low, high = (F.bround(bound, 0).cast("string") for bound in (min_usd, max_usd))
    return F.coalesce(
        F.concat(F.lit("$"), low, F.lit(" – $"), high), F.lit(UNDISCLOSED_SALARY_LABEL)
    )
