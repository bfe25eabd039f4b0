"""strata: a bronze / silver / gold retail ELT engine built on Spark DataFrames.

Raw customer, purchase and promotion files are landed unchanged (bronze), typed, validated,
quarantined and deduplicated (silver), then shaped into a star schema with KPI tables and time
rollups (gold).  Every step is a DataFrame transformation planned by Catalyst; only the job
modules in ``strata.plans.jobs`` and ``strata.streaming`` write data or trigger actions.
"""

__version__ = "0.1.0"
