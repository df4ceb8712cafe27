"""Parsing and validation of user-entered report requests."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tenurescope.functions.cases import holds

# Report types and their headings. The first entry is the default for unrecognized actions.
ACTION_LABELS = {
    "explain": "Prediction Explanation",
    "retention": "Retention Action Plan",
    "summary": "Risk Profile Summary",
    "exit": "Exit Interview Summary",
}

_NON_ZERO_INTEGER_PATTERN = r"\A[+-]?0*+[1-9][0-9]*\z"


def has_employee_id() -> Column:
    """Return whether the trimmed `employee_ref` is a non-zero integer."""
    return holds(F.trim("employee_ref").rlike(_NON_ZERO_INTEGER_PATTERN))


def requested_employee_id() -> Column:
    """Return the requested employee id, or null if it is missing, invalid or overflows a long."""
    return F.when(has_employee_id(), F.trim("employee_ref").try_cast("long"))


def requested_action() -> Column:
    """Return `action_name` if it exactly matches a known action, otherwise the default action."""
    raw_action = F.col("action_name")
    default_action = next(iter(ACTION_LABELS))
    return F.when(raw_action.isin(*ACTION_LABELS), raw_action).otherwise(default_action)


def request_status(is_found: Column) -> Column:
    """Return the request status: `ok`, `no_id` or `not_found`."""
    return (
        F.when(is_found, "ok").when(has_employee_id(), "not_found").otherwise("no_id")
    )
