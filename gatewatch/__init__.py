"""Screening analytics on Spark.

Batch and Structured Streaming jobs for gate thermometer feeds, passenger
registrations and shift-note text: parsing with quarantine, band screening and
routing, lookups, running aggregates, time and count windows, stateful change
alerts, and keyed sinks. Every operator is a function from DataFrame to
DataFrame built on Spark's public API, so Catalyst plans the work.
"""

__version__ = "0.1.0"
