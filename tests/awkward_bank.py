"""Generate a small, random and deliberately dirty bank dataset. All data, including the corrupted files, is synthetic.

Low-cardinality ids and dates make overlaps, ties and duplicates common, as are nulls.
"""

from __future__ import annotations

from collections.abc import Iterator
from datetime import date, datetime, time, timedelta
from decimal import Decimal
from random import Random

from ledgerspark import tables
from ledgerspark.schema import MONEY, RATE, Field, Table
from ledgerspark.sources.feeds import FEEDS, Feed

ROW_COUNTS = {
    tables.POSTINGS: 900,
    tables.SNAPSHOTS: 90,
    tables.ACCOUNTS: 110,
    tables.CURRENCIES: 20,
    tables.RATES: 50,
    tables.CHART: 20,
    tables.DAILY_BALANCES: 400,
    tables.CLIENTS: 150,
    tables.DEALS: 250,
    tables.HOLIDAYS: 250,
    tables.PRODUCTS: 40,
}
BOUNDARY_DATES = [
    date(2017, 12, 31),
    date(2018, 1, 1),
    date(2018, 1, 31),
    date(2018, 2, 1),
    date(2018, 3, 11),
]
OUTLIER_DATES = [date(218, 1, 5), date(1582, 10, 10), date(8102, 1, 5)]
VALUES_BY_COLUMN = {
    "account_number": [
        "10101810",
        "10101840",
        "10202810",
        "20202810",
        "00123456",
        "123",
        "TMP-1",
        "NULL",
        '1;"2 ',
        "",
    ],
    "char_type": ["А", "А", "А", "П", "П", "П", "A", "п", " "],
    "characteristic": ["А", "П", "A"],
    "chapter": ["А", "Б"],
    "currency_code": ["643", "810", "840", "047", "47"],
    "currency_rk": [1, 2, 3, 4],
    "department_rk": [1, 2],
    "product_rk": [1, 2, 3, 4, 5],
}
TEXTS = ["plain", " padded ", 'say "hi"', "a;b,c", "é", "Plain"]
AMOUNTS = [
    "0",
    "5.5",
    "5.5",
    "-5.5",
    "100",
    "0.00000001",
    "-0.00000005",
    "123456789012.12345678",
]
RATES = ["1", "0.5", "57.60020001", "0.00000001"]
CORRUPTION_BYTES = [b"\x81", b'"', b";", b",", b" ", b"9" * 30, b"x"]


def generate_edge_case_data(seed: int) -> dict[Table, list[dict]]:
    rng = Random(seed)
    rows_by_table = {
        table: _table_rows(rng, table, count) for table, count in ROW_COUNTS.items()
    }
    records = [
        record
        for delivery_no in (1, 2, 4, 7)
        for feed in FEEDS
        for record in _file(rng, feed, delivery_no)
    ]
    records.append(
        {"feed": "unheard_of", "delivery_no": 5, "header_line": "x", "raw_record": b"1"}
    )
    rows_by_table[tables.FEED_RECORDS] = [
        {**record, "line_id": line_id} for line_id, record in enumerate(records, 1)
    ]
    for rows in rows_by_table.values():
        rng.shuffle(rows)
    return rows_by_table


def _table_rows(rng: Random, table: Table, count: int) -> list[dict]:
    rows = [_random_row(rng, table) for _ in range(count)]
    if table.layer == "ds" and table.key:
        return list(
            {tuple(row[name] for name in table.key): row for row in rows}.values()
        )
    rows += rng.choices(rows, k=count // 10) + rows[:1] * (count // 10)
    return [{**row, "row_seq": row_seq} for row_seq, row in enumerate(rows)]


def _random_row(rng: Random, table: Table, required: tuple[str, ...] = ()) -> dict:
    row = {}
    for field in table.fields:
        nullable = not field.required and field.name not in required
        row[field.name] = (
            None if nullable and rng.random() < 0.08 else _random_value(rng, field)
        )
    return row


def _random_value(rng: Random, field: Field) -> object:
    if field.name in VALUES_BY_COLUMN:
        return rng.choice(VALUES_BY_COLUMN[field.name])
    if field.name == "ledger_account":
        number = rng.choice([10101, 10202, 123])
        return str(number) if field.type == "string" else number
    if field.type == "date":
        return _random_date(rng, field.name)
    if field.type == "timestamp_ntz":
        return datetime.combine(
            _random_date(rng, field.name),
            rng.choice([time.min, time(2, 30), time(23, 59, 59)]),
        )
    if field.type in (MONEY, RATE):
        return Decimal(rng.choice(AMOUNTS if field.type == MONEY else RATES))
    if field.type == "string":
        return rng.choice(TEXTS)[: field.max_length]
    if field.type == "boolean":
        return rng.random() < 0.5
    return 1 if rng.random() < 0.3 else rng.randint(-2, 30)


def _random_date(rng: Random, column_name: str) -> date:
    if column_name in ("on_date", "from_date"):
        return rng.choice(BOUNDARY_DATES[:2])
    if column_name == "oper_date" and rng.random() < 0.01:
        return rng.choice(OUTLIER_DATES)
    is_end_date = column_name.endswith(("end_date", "to_date", "finish_date"))
    if is_end_date and rng.random() < 0.3:
        return rng.choice([date(2018, 3, 31), date(2999, 12, 31), date.max])
    if rng.random() < 0.3:
        return rng.choice(BOUNDARY_DATES)
    return date(2017, 12, 20) + timedelta(
        rng.randint(0, 110) + (20 if is_end_date else 0)
    )


def _file(rng: Random, feed: Feed, delivery_no: int) -> Iterator[dict]:
    """Yield one feed file's records, with mixed headers. Delivery 2 is corrupt; delivery 7 may be missing or empty."""
    if delivery_no == 7 and rng.random() < 0.2:
        return
    file_metadata = {"feed": feed.name, "delivery_no": delivery_no}
    headers = [_random_header(rng, feed) for _ in range(2)]
    yield {
        **file_metadata,
        "header_line": feed.separator.join(headers[0]),
        "raw_record": rng.choice([None, b""]),
    }
    row_count = 0 if delivery_no == 7 and rng.random() < 0.4 else 30
    rows = [_random_row(rng, feed.table, feed.table.key) for _ in range(row_count)]
    for row in rows + rows[:5]:
        names = rng.choice(headers)
        row = {**row, "account_number": row.get("account_number", "") + "0"}
        raw = feed.separator.join(
            _format_csv_value(rng, feed, row[name.lower()]) for name in names
        ).encode(feed.encoding)
        if delivery_no == 2 and rng.random() < 0.7:
            offset = rng.randint(0, len(raw))
            raw = (
                raw[:offset]
                + rng.choice(CORRUPTION_BYTES)
                + raw[offset + rng.choice([0, 1]) :]
            )
        if delivery_no == 2 and rng.random() < 0.1:
            names = rng.choice([names[1:], names + names[:1], [*names, "extra"]])
        yield {
            **file_metadata,
            "header_line": feed.separator.join(names),
            "raw_record": raw,
        }


def _random_header(rng: Random, feed: Feed) -> list[str]:
    names = [
        name
        for name in feed.columns
        if name in feed.required_headers or rng.random() < 0.7
    ]
    return [
        rng.choice([name, name.upper(), name.title()])
        for name in rng.sample(names, len(names))
    ]


def _format_csv_value(rng: Random, feed: Feed, value: object) -> str:
    if value is None:
        text = rng.choice(["", "NaN", "NULL"])
    elif isinstance(value, date):
        width = rng.choice([1, 2])
        text = feed.date_form.replace("year", f"{value.year:04}").replace(
            "month", f"{value.month:0{width}}"
        )
        text = text.replace("day", f"{value.day:0{width}}")
    elif isinstance(value, Decimal):
        text = format(value, rng.choice(["f", ".10f", "E"]))
    elif isinstance(value, int):
        text = format(value, rng.choice(["d", "+04d"]))
    else:
        text = str(value)
    if '"' in text or feed.separator in text or rng.random() < 0.1:
        return '"' + text.replace('"', '""') + '"'
    return text
