"""Ready-to-run plans: each takes the session and a table folder and returns a DataFrame.

A plan wires the operators with their default parameters; the jobs in
`flowmetrics.plans.jobs` also write their outputs. Reference SQL beside a
plan states the same result for DuckDB over the same tables.
"""
