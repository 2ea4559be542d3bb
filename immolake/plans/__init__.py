"""Pipelines composed from the operators, and the runnable jobs built on them."""
