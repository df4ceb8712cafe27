"""Defaults shared across jobs. Each can be overridden with a job argument."""

from datetime import date

# The as-of date for reports. No job reads the system clock, so reruns are reproducible.
REPORT_DATE = date(2026, 4, 1)

# Start dates of the months that have ended but are not yet in the snapshot fact table.
OPEN_MONTHS = (date(2026, 1, 1), date(2026, 2, 1), date(2026, 3, 1))

# Random seed for data splits, cross-validation folds, random forests and clustering.
SEED = 42
