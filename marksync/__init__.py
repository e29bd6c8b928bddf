"""marksync: keep reporting tables in step with an operational retail database.

The package finds what each reporting target is missing from high-water marks,
date windows and backfills, joins the normalised product, category, receipt and
stock tables into reporting feeds, rolls stock documents up into daily totals and
appends the results in a way that is safe to rerun.  Everything is expressed with
the DataFrame API so that Catalyst plans the scans, joins and aggregates.

Subpackages:

* ``sources``   -- source tables, reporting targets, CSV/parquet stages, JDBC.
* ``functions`` -- column expressions (date windows, card numbers, row digests).
* ``operators`` -- marks, increments, joins, surrogate keys, prefix scans.
* ``plans``     -- the feeds, the sync runner and the reporting queries.
* ``streaming`` -- Structured Streaming forms of the receipt feed and rollups.
* ``jobs``      -- every query as a function of ``(spark, folder)``.
"""

__all__ = ["functions", "jobs", "operators", "plans", "sources", "streaming"]
