"""ledgerlake: Spark jobs for quarterly claim-expense ledgers of health-plan operators.

The package ingests statement files, consolidates their claim lines, enriches them from an
operator registry, publishes a star schema (operator dimension, expense fact) and answers the
analytic questions asked of it. Every job is a function from DataFrames to DataFrames, so
Catalyst plans the whole chain; see ``ledgerlake.jobs`` for one entry point per job.
"""

__all__ = ["functions", "jobs", "operators", "plans", "session", "sources", "streaming", "tables"]
