"""Predictive models that estimate expected values for a play or week, for comparison with actual outcomes.

Every model is trained on counts. Plays are first aggregated to a fixed number of situations or to one row per team.
Per-team parameters stay in DataFrames and are joined in, since the number of teams is unbounded.
"""
