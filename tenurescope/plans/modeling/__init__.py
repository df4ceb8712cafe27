"""Attrition model: data extraction, features, training, evaluation, scoring and baselines."""
