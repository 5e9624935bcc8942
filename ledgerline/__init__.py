"""ledgerline: ledger, settlement and compliance analytics on Spark.

Plain functions from DataFrames to DataFrames:

* ``ledgerline.sources``   typed scans of the store's tables and parsing of logged requests
* ``ledgerline.functions`` column expressions shared by the operators (money, JSON, ids, rules)
* ``ledgerline.operators`` the relational operators (ledger, reconciliation, lifecycles,
  quorum, screening, access, gateway log, outbox, events, audit, data quality, reports)
* ``ledgerline.plans``     runnable jobs of ``(spark, location)`` that read the tables and
  compose operators, including the batch jobs that append to a store
* ``ledgerline.streaming`` Structured Streaming versions of the relay, the consumer,
  settlement admission, balances and continuous reconciliation
"""

__version__ = "0.1.0"
