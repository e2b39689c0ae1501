"""ledgerlake: a Spark-native banking ELT and fraud analytics library.

Daily core-banking feeds (customers, accounts, transactions) arrive as JSON
envelopes. ledgerlake loads them into date-partitioned raw tables, refines them
through bronze, silver and gold layers, scores transactions for fraud, rolls
the results up into account metrics and customer risk profiles, and checks each
layer against declared data-quality rules.

Every transformation is a function from DataFrames to DataFrames, so Catalyst
sees one logical plan per job; I/O lives in ``ledgerlake.sources`` and the
end-to-end jobs in ``ledgerlake.plans`` and ``ledgerlake.streaming``.
"""

__version__ = "0.1.0"
