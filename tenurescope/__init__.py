"""Workforce attrition analytics on Apache Spark."""
