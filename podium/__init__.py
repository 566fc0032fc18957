"""podium: curation and analytics of multi-sport competition data on Spark.

The package cleans five raw tables (athletes, coaches, teams, gender entries
and medals), models them as a star schema, and answers ranking, participation,
age and medal questions with plain DataFrame plans that Catalyst optimises.

Layout:

* ``functions``  - column expressions (text repair, ratios, rounding).
* ``operators``  - table primitives that work on any DataFrame (keyed
  dedupe, global numbering, top-k, lookups, sampling, graph components).
* ``sources``    - declared schemas, raw readers, CSV and table sinks.
* ``plans``      - the domain: cleaning, the star schema, queries,
  measures, dashboard datasets, checks and the curation job.
* ``streaming``  - incremental ingest of athlete registrations.
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming"]
