"""Skew-resistant DataFrame operators used by the jobs. None sends a large group to a single task."""
