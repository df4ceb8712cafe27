"""Rule-based monthly exit probability: a logistic function of nine boolean conditions."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from tenurescope.functions.cases import holds
from tenurescope.functions.pay import pay_in_band_units
from tenurescope.functions.tenure import FIRST_YEAR_SPIKE, FOURTH_YEAR_SPIKE

# Intercept (monthly log odds of exit when no condition is true) and per-condition coefficients.
BASE_LOG_ODDS = Decimal("-4.2")
TERM_WEIGHTS = {
    "tenure_new": Decimal("0.5"),
    "tenure_1yr": Decimal("0.9"),
    "tenure_4yr": Decimal("0.6"),
    "low_band_position": Decimal("0.8"),
    "very_low_engagement": Decimal("1.1"),
    "low_engagement": Decimal("0.4"),
    "poor_manager": Decimal("0.7"),
    "high_overtime": Decimal("0.5"),
    "long_commute": Decimal("0.3"),
}

# Condition thresholds.
NEW_HIRE_BELOW_MONTHS = 3
LOW_BAND_POSITION_BELOW = Decimal("0.25")
VERY_LOW_ENGAGEMENT_BELOW = Decimal("2.5")
LOW_ENGAGEMENT_BELOW = Decimal("3.2")
POOR_MANAGER_BELOW = 0.4
HIGH_OVERTIME_ABOVE = 15
LONG_COMMUTE_ABOVE = 25

# Lower and upper bounds on the exit probability.
HAZARD_LIMITS = (0.002, 0.35)


def hazard_conditions() -> dict[str, Column]:
    """Return each term's boolean condition on a snapshot row. Null inputs evaluate to false."""
    tenure = F.col("tenure_months")
    engagement = F.col("engagement_score")
    band_width = F.col("pay_band_max") - F.col("pay_band_min")
    pay_above_min = pay_in_band_units() - F.col("pay_band_min")
    has_very_low_engagement = engagement < VERY_LOW_ENGAGEMENT_BELOW
    conditions = {
        "tenure_new": tenure < NEW_HIRE_BELOW_MONTHS,
        "tenure_1yr": tenure.between(*FIRST_YEAR_SPIKE),
        "tenure_4yr": tenure.between(*FOURTH_YEAR_SPIKE),
        "low_band_position": (band_width > 0)
        & (pay_above_min < band_width * LOW_BAND_POSITION_BELOW),
        "very_low_engagement": has_very_low_engagement,
        "low_engagement": ~has_very_low_engagement
        & (engagement < LOW_ENGAGEMENT_BELOW),
        "poor_manager": F.col("manager_quality") < POOR_MANAGER_BELOW,
        "high_overtime": F.col("overtime_hours") > HIGH_OVERTIME_ABOVE,
        "long_commute": F.col("commute_distance_km") > LONG_COMMUTE_ABOVE,
    }
    return {term: holds(condition) for term, condition in conditions.items()}


def log_odds() -> Column:
    """Sum the intercept and the weights of true conditions, in integer tenths so ties are exact."""
    terms = (
        F.col(term).cast("int") * int(weight * 10)
        for term, weight in TERM_WEIGHTS.items()
    )
    return sum(terms, F.lit(int(BASE_LOG_ODDS * 10))) / 10


def hazard(logit: Column) -> Column:
    """Convert log odds to a probability, clamped to `HAZARD_LIMITS`."""
    lower_bound, upper_bound = map(F.lit, HAZARD_LIMITS)
    return F.greatest(lower_bound, F.least(upper_bound, 1 / (1 + F.exp(-logit))))
