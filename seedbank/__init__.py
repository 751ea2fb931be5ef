"""seedbank: Spark jobs for seed-germination trials and seed-bank dataviews.

The package works on whole tables at once:

* ``sources``   – typed readers for the trial tables and saved dataview responses.
* ``plans``     – jobs that clean, validate and publish table versions.
* ``operators`` – DataFrame-to-DataFrame operators: the seed ledger and balances,
  lineage over the transfer graph, integrity audits, guarded changes and
  dataview curation.
* ``streaming`` – the count feed as a Structured Streaming job.
* ``functions`` – SQL table functions and views for SQL users.
"""

from seedbank.trials import Trials

__all__ = ["Trials"]
