"""ledgerlake: payment-ledger and warehouse-catalog jobs on Spark DataFrames.

The package turns raw wallet transactions and their lookups into a ledger
table and a classified cleared-transactions table (batch, incremental or
streaming), runs data checks on them, and runs catalog-wide jobs over column
documentation and table layout. Every step is a function from DataFrames to a
DataFrame built from native Spark expressions, so Catalyst plans the work and
the cluster executes it.
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
