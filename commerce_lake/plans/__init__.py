"""Table-level plans: silver cleaning, gold marts, dashboards and analyses.

Each plan is a pure function of DataFrames; reading and writing happen in
``commerce_lake.jobs`` and ``commerce_lake.plans.layers``.
"""
