"""Bank ledger analytics on PySpark: feed loading, daily marts, the trial balance, repairs and audits."""

__version__ = "0.1.0"
