"""Measurement of marketing experiments on Spark.

From treatment assignments, client outcomes and email feedback, the library
attributes outcomes to treatment windows and builds day-by-day cumulative
success and engagement curves for every campaign, cohort and test cell, with
channel breakdowns, roll-ups, test-versus-control lift and data-quality
checks. Every step is a DataFrame transformation on Spark's own functions.
"""

__version__ = "0.1.0"
