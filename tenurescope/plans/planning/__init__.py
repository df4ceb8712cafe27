"""Workforce planning: headcount, replacement budgets, management hierarchy and succession."""
