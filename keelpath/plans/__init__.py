"""Whole pipelines composed from the operators: cleaning, detection, reporting, runs."""
