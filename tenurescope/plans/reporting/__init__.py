"""Descriptive reporting: attrition reports, risk lists, trends and dashboard views."""
