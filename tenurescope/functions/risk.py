"""Risk flags, rule-based and model-based risk tiers, and regretted attrition definitions."""

from collections.abc import Iterable
from dataclasses import dataclass
from decimal import Decimal
from functools import reduce
from operator import add

from pyspark.sql import Column
from pyspark.sql import functions as F

from tenurescope.functions.cases import first_match, holds, indicator, right_closed_bin
from tenurescope.functions.tenure import FIRST_YEAR_SPIKE, FOURTH_YEAR_SPIKE

HIGH_PERFORMER_RATING = 4

# Flag columns in report order, with the display labels shown to managers.
FLAG_LABELS = {
    "flag_low_engagement": "Low Engagement",
    "flag_high_overtime": "High Overtime",
    "flag_long_commute": "Long Commute",
    "flag_no_raise_1yr": "No Raise >1yr",
    "flag_low_pto_use": "Low PTO Use",
    "flag_tenure_spike_1yr": "1-Year Tenure Risk",
    "flag_tenure_spike_4yr": "4-Year Tenure Risk",
}

# Tiers for the predicted exit probability. Upper bounds are inclusive.
TIERS = ("Low", "Medium", "High")
PROBABILITY_EDGES = (0.0, 0.3, 0.6, 1.0)


@dataclass(frozen=True)
class RiskRules:
    """Thresholds for each risk flag and the minimum flag count for each tier."""

    engagement_below: Decimal = Decimal(3)
    overtime_hours_above: Decimal = Decimal(15)
    commute_km_above: Decimal = Decimal(25)
    days_without_raise_above: int = 365
    pto_hours_below: Decimal = Decimal(8)
    medium_from_flags: int = 2
    high_from_flags: int = 4

    def flags(self) -> dict[str, Column]:
        """Return the seven risk flags as 0/1 columns. Null inputs yield 0."""
        days_since_last_raise = F.col("days_since_last_raise")
        tenure = F.col("tenure_months")
        conditions = {
            "flag_low_engagement": F.col("engagement_score") < self.engagement_below,
            "flag_high_overtime": F.col("overtime_hours") > self.overtime_hours_above,
            "flag_long_commute": F.col("commute_distance_km") > self.commute_km_above,
            "flag_no_raise_1yr": days_since_last_raise > self.days_without_raise_above,
            "flag_low_pto_use": F.col("pto_hours_used") < self.pto_hours_below,
            "flag_tenure_spike_1yr": tenure.between(*FIRST_YEAR_SPIKE),
            "flag_tenure_spike_4yr": tenure.between(*FOURTH_YEAR_SPIKE),
        }
        return {name: indicator(condition) for name, condition in conditions.items()}

    def tier(self, num_flags: Column) -> Column:
        """Map a flag count to its rule-based risk tier."""
        thresholds = {"High": self.high_from_flags, "Medium": self.medium_from_flags}
        return first_match(
            ((num_flags >= n, tier) for tier, n in thresholds.items()), "Low"
        )


STANDARD_RULES = RiskRules()


def flag_count(flag_cols: Iterable[str]) -> Column:
    """Count how many of the given flag columns are set."""
    return reduce(add, map(F.col, flag_cols))


def probability_tier(probability: Column) -> Column:
    """Map a predicted exit probability to its risk tier; null for exactly 0."""
    return right_closed_bin(probability, PROBABILITY_EDGES, TIERS)


def is_high_performer() -> Column:
    """Return whether the rating is at least `HIGH_PERFORMER_RATING`; false for null."""
    return holds(F.col("performance_rating") >= HIGH_PERFORMER_RATING)


def is_regretted_by_rating() -> Column:
    """Return whether a high performer left for any reason (the fact table's definition)."""
    return holds("attrition_flag") & is_high_performer()


def is_regretted_by_interview() -> Column:
    """Return whether a high performer left voluntarily (the stricter exit interview definition)."""
    return is_high_performer() & ~holds(
        F.col("exit_reason_category").contains("Involuntary")
    )
