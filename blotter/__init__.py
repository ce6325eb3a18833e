"""Batch and streaming analytics over city crime-report tables, built on Spark.

The package is organised by role:

- ``blotter.sources``: readers for the report extracts and their dimension
  lists (Parquet, CSV, positional CSV), format conversion and SQL views.
- ``blotter.functions``: ``Column`` builders (date parsing, day parts,
  descent labels, money text, firearm rules, map projection and
  ellipsoidal distance).
- ``blotter.operators``: reusable table operators (lookup
  joins, strategy-hinted joins, deterministic dedup, ranking, top-k).
- ``blotter.plans``: the analyses themselves, each a lazy ``DataFrame``.
- ``blotter.streaming``: the same analyses kept current over arriving files.
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
