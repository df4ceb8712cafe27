"""Pay rules: annual pay, replacement cost, pay bands and time since the last raise."""

from collections.abc import Mapping
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from tenurescope.functions.cases import translate
from tenurescope.functions.exact import to_hundredths, rounded_ratio, integer_divide

PAID_HOURS_PER_YEAR = 2080
DAYS_PER_PAY_MONTH = 30

# Replacement cost as a multiple of annual pay, by job level. Unlisted levels default to 1.
REPLACEMENT_FACTORS = {
    "Frontline": Decimal("0.5"),
    "Team Lead": Decimal("0.75"),
    "Store Manager": Decimal("1.5"),
    "Regional": Decimal("2"),
    "Corporate": Decimal("2"),
}

# Standard (min, max) pay band by job level: per hour for hourly levels, otherwise per year.
STANDARD_BANDS = {
    "Frontline": (15, 19),
    "Team Lead": (19, 24),
    "Store Manager": (55000, 75000),
    "Regional": (80000, 110000),
    "Corporate": (60000, 95000),
}
HOURLY_LEVELS = ("Frontline", "Team Lead")


def annual_pay() -> Column:
    """Return annualized pay. Any employment type other than exactly `Hourly` counts as salaried."""
    annualized_hourly = F.col("hourly_rate") * PAID_HOURS_PER_YEAR
    annualized_salary = F.col("monthly_salary") * 12
    return F.when(F.col("employment_type") == "Hourly", annualized_hourly).otherwise(
        annualized_salary
    )


def replacement_factor(factors: Mapping[str, Decimal] = REPLACEMENT_FACTORS) -> Column:
    """Return the replacement cost for the row's job level as a multiple of annual pay."""
    return translate(F.col("job_level"), factors, Decimal(1))


def replacement_cost(factors: Mapping[str, Decimal] = REPLACEMENT_FACTORS) -> Column:
    """Return the unrounded cost of replacing the employee, or null if their pay is null."""
    return annual_pay() * replacement_factor(factors)


def pay_in_band_units() -> Column:
    """Return pay in the same unit as its band: the hourly rate if present, else annual salary."""
    return F.coalesce(F.col("hourly_rate"), F.col("monthly_salary") * 12)


def band_position(pay: Column, places: int) -> Column:
    """Return the relative position of pay in its band, from 0 (minimum) to 1 (maximum).

    Pay outside the band is not clamped. A zero-width band returns null.
    """
    band_min = to_hundredths(F.col("pay_band_min"))
    band_max = to_hundredths(F.col("pay_band_max"))
    return rounded_ratio(to_hundredths(pay) - band_min, band_max - band_min, places)


def days_since_raise(as_of_date: Column) -> Column:
    """Return the number of days since the pay record's effective date."""
    return F.datediff(as_of_date, "effective_date")


def months_since_raise(as_of_date: Column) -> Column:
    """Return the number of complete 30-day months since the pay record's effective date."""
    return integer_divide(days_since_raise(as_of_date), DAYS_PER_PAY_MONTH).cast("int")


def standard_band(job_level: Column) -> dict[str, Column]:
    """Return the pay type and band limits for a job level. Unknown levels get null limits."""
    return {
        "pay_type": F.when(job_level.isin(*HOURLY_LEVELS), "Hourly").otherwise(
            "Salaried"
        ),
        "band_min": translate(
            job_level, {k: Decimal(low) for k, (low, _) in STANDARD_BANDS.items()}
        ),
        "band_max": translate(
            job_level, {k: Decimal(high) for k, (_, high) in STANDARD_BANDS.items()}
        ),
    }


def split_pay(pay: Column, pay_type: Column) -> dict[str, Column]:
    """Split a pay rate into the fact table's two pay columns, one of which is always null."""
    is_hourly = pay_type.eqNullSafe("Hourly")
    return {
        "hourly_rate": F.when(is_hourly, pay),
        "monthly_salary": F.when(
            ~is_hourly, rounded_ratio(to_hundredths(pay), F.lit(12 * 100), 2)
        ),
    }
