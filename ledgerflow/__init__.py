"""ledgerflow: a Spark-native courier-settlement warehouse.

Raw paged API responses land in staging tables, are flattened, typed,
validated and upserted into detail tables, and feed a monthly courier
payout ledger computed in exact decimal arithmetic.  Every job is a
DataFrame plan; batch and Structured Streaming entry points share the
same operators.
"""

__version__ = "0.1.0"
