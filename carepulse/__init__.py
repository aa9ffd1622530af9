"""carepulse: encounter analytics on Apache Spark.

Loads patient, organization, payer and encounter data into typed tables, builds
the one-row-per-encounter analysis view, and produces KPI reports, data-quality
checks, status summaries, reconciliations and a flat CSV extract. Every job is a
lazy DataFrame plan, so Catalyst prunes columns, pushes filters into the Parquet
scan and lets adaptive execution pick join strategies and split skewed keys.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
