"""Minimal ledger data for hand-calculated tests: a rouble asset account and a dollar liability account."""

from ledgerspark.tables import ACCOUNTS, CHART, POSTINGS, RATES, SNAPSHOTS

TWO_ACCOUNTS = {
    ACCOUNTS: [
        ("2017-12-01", "2018-02-28", 1, "11111810000000000001", "А", 1, "643"),
        ("2017-12-01", "2018-02-15", 2, "22222840000000000002", "П", 2, "840"),
    ],
    CHART: [{"ledger_account": 11111, "chapter": "А", "start_date": "2000-01-01"}],
    RATES: [("2017-12-01", "2018-01-01", 2, 50), ("2018-01-02", "2018-12-31", 2, 60)],
    SNAPSHOTS: [("2017-12-31", 1, 1, 100), ("2017-12-31", 2, 2, 10)],
    POSTINGS: [("2018-01-01", 2, 1, 2, 100), ("2018-01-03", 1, 2, 60, 1)],
}
