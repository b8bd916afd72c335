"""docketflow: court-calendar text service data jobs on Spark DataFrames.

The package turns a dirty daily docket feed into one nested row per case,
answers name and citation searches in bulk, replays and streams the SMS
dialog, and runs the daily reminder and watched-citation sweeps into an
outbox table.  Every job is a DataFrame-in, DataFrame-out function; I/O
lives at the edges in ``sources`` and ``plans``.
"""

__all__ = ["operators", "sources", "functions", "plans", "streaming", "jobs"]
