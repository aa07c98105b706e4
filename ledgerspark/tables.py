"""Warehouse table definitions.

Layers `ds` (ledger) and `rd` (loans and a second balance system) hold detail data, `dm` holds marts and `audit` holds
data quality findings. `_rk` is a surrogate key. `debet` (debit) and `cource` (rate) are the source systems' spellings.
"""

from __future__ import annotations

from ledgerspark.schema import MONEY, RATE, Field, Table, ValidityColumns, fields

FEED_RECORDS = Table(
    "landing",
    "feed_records",
    (
        Field("line_id", "bigint", required=True),
        Field("feed", "string", required=True),
        Field("delivery_no", "int", required=True),
        Field("header_line", "string", required=True),
        Field("raw_record", "binary"),
    ),
    key=("feed", "delivery_no", "line_id"),
)

SNAPSHOTS = Table(
    "ds",
    "ft_balance_f",
    (
        Field("on_date", "date", required=True),
        Field("account_rk", "bigint", required=True),
        Field("currency_rk", "bigint"),
        Field("balance_out", MONEY),
    ),
    key=("on_date", "account_rk"),
    day_column="on_date",
)

POSTINGS = Table(
    "ds",
    "ft_posting_f",
    (
        Field("oper_date", "date", required=True),
        *fields("bigint", "credit_account_rk", "debet_account_rk", required=True),
        *fields(MONEY, "credit_amount", "debet_amount"),
        Field("received_at", "timestamp_ntz"),
    ),
    day_column="oper_date",
)

ACCOUNTS = Table(
    "ds",
    "md_account_d",
    (
        *fields("date", "data_actual_date", "data_actual_end_date", required=True),
        Field("account_rk", "bigint", required=True),
        Field("account_number", "string", required=True, max_length=20),
        Field("char_type", "string", required=True, max_length=1),
        Field("currency_rk", "bigint", required=True),
        Field("currency_code", "string", required=True, max_length=3),
        Field("department_rk", "bigint"),
    ),
    key=("data_actual_date", "account_rk"),
    validity=ValidityColumns("account_rk", "data_actual_date", "data_actual_end_date"),
)

CURRENCIES = Table(
    "ds",
    "md_currency_d",
    (
        Field("currency_rk", "bigint", required=True),
        Field("data_actual_date", "date", required=True),
        Field("data_actual_end_date", "date"),
        *fields("string", "currency_code", "code_iso_char", max_length=3),
        Field("currency_name", "string"),
    ),
    key=("currency_rk", "data_actual_date"),
    validity=ValidityColumns("currency_rk", "data_actual_date", "data_actual_end_date"),
)

RATES = Table(
    "ds",
    "md_exchange_rate_d",
    (
        Field("data_actual_date", "date", required=True),
        Field("data_actual_end_date", "date"),
        Field("currency_rk", "bigint", required=True),
        Field("reduced_cource", RATE),
        Field("code_iso_num", "string", max_length=3),
    ),
    key=("data_actual_date", "currency_rk"),
    validity=ValidityColumns("currency_rk", "data_actual_date", "data_actual_end_date"),
)

CHART = Table(
    "ds",
    "md_ledger_account_s",
    (
        Field("chapter", "string", max_length=1),
        Field("chapter_name", "string", max_length=16),
        Field("section_number", "int"),
        Field("section_name", "string", max_length=22),
        Field("subsection_name", "string", max_length=21),
        Field("ledger1_account", "int"),
        Field("ledger1_account_name", "string", max_length=47),
        Field("ledger_account", "int", required=True),
        Field("ledger_account_name", "string", max_length=153),
        Field("characteristic", "string", max_length=1),
        *fields("int", "is_resident", "is_reserve", "is_reserved", "is_loan"),
        *fields("int", "is_reserved_assets", "is_overdue", "is_interest"),
        Field("pair_account", "string", max_length=5),
        Field("start_date", "date", required=True),
        Field("end_date", "date"),
        Field("is_rub_only", "int"),
        *fields(
            "string",
            "min_term",
            "min_term_measure",
            "max_term",
            "max_term_measure",
            max_length=1,
        ),
        *fields(
            "string",
            "ledger_acc_full_name_translit",
            "is_revaluation",
            "is_correct",
            max_length=1,
        ),
    ),
    key=("ledger_account", "start_date"),
    validity=ValidityColumns(
        "ledger_account", "start_date", "end_date", null_end_is_open=True
    ),
)

DAILY_BALANCES = Table(
    "rd",
    "rd_account_balance",
    (
        Field("account_rk", "bigint"),
        Field("effective_date", "date"),
        *fields(MONEY, "account_in_sum", "account_out_sum"),
    ),
    key=("account_rk", "effective_date"),
)

_EFFECTIVE_DATES = fields("date", "effective_from_date", "effective_to_date")

DEALS = Table(
    "rd",
    "rd_deal_info",
    (
        *fields("bigint", "row_seq", "deal_rk"),
        *fields("string", "deal_num", "deal_name"),
        Field("deal_sum", MONEY),
        *fields("bigint", "client_rk", "agreement_rk"),
        Field("deal_start_date", "date"),
        *fields("bigint", "department_rk", "product_rk"),
        Field("deal_type_cd", "string"),
        *_EFFECTIVE_DATES,
    ),
    key=("deal_rk", "effective_from_date"),
    validity=ValidityColumns("deal_rk", "effective_from_date", "effective_to_date"),
)

HOLIDAY_TERMS = (
    Field("loan_holiday_type_cd", "string"),
    *fields(
        "date",
        "loan_holiday_start_date",
        "loan_holiday_finish_date",
        "loan_holiday_fact_finish_date",
    ),
    Field("loan_holiday_finish_flg", "boolean"),
    Field("loan_holiday_last_possible_date", "date"),
)

HOLIDAYS = Table(
    "rd",
    "rd_loan_holiday",
    (Field("deal_rk", "bigint"), *HOLIDAY_TERMS, *_EFFECTIVE_DATES),
    key=("deal_rk", "effective_from_date"),
    validity=ValidityColumns("deal_rk", "effective_from_date", "effective_to_date"),
)

PRODUCTS = Table(
    "rd",
    "rd_product",
    (Field("product_rk", "bigint"), Field("product_name", "string"), *_EFFECTIVE_DATES),
    key=("product_rk", "effective_from_date"),
    validity=ValidityColumns("product_rk", "effective_from_date", "effective_to_date"),
)

CLIENTS = Table(
    "dm",
    "dm_client",
    (
        Field("client_rk", "bigint"),
        *_EFFECTIVE_DATES,
        *fields("string", "client_name", "segment_cd", "postal_address"),
    ),
    key=("client_rk", "effective_from_date"),
    validity=ValidityColumns("client_rk", "effective_from_date", "effective_to_date"),
)

TURNOVER_MART = Table(
    "dm",
    "dm_account_turnover_f",
    (
        Field("on_date", "date"),
        Field("account_rk", "bigint"),
        *fields(
            MONEY,
            "credit_amount",
            "credit_amount_rub",
            "debet_amount",
            "debet_amount_rub",
        ),
    ),
    key=("on_date", "account_rk"),
    day_column="on_date",
)

BALANCE_MART = Table(
    "dm",
    "dm_account_balance_f",
    (
        Field("on_date", "date"),
        Field("account_rk", "bigint"),
        *fields(MONEY, "balance_out", "balance_out_rub"),
    ),
    key=("on_date", "account_rk"),
    day_column="on_date",
)

# Form 101 reports each measure in roubles three times: for rouble accounts, foreign-currency accounts and in total.
FORM_101_MEASURES = ("balance_in", "turn_deb", "turn_cre", "balance_out")
FORM_101_AMOUNTS = tuple(
    f"{measure}_{part}"
    for measure in FORM_101_MEASURES
    for part in ("rub", "val", "total")
)

FORM_101 = Table(
    "dm",
    "dm_f101_round_f",
    (
        *fields("date", "from_date", "to_date"),
        Field("chapter", "string", max_length=1),
        Field("ledger_account", "string", max_length=5),
        Field("characteristic", "string", max_length=1),
        *fields(MONEY, *FORM_101_AMOUNTS),
    ),
    key=("from_date", "chapter", "ledger_account", "characteristic"),
    day_column="from_date",
)

FORM_101_COPY = FORM_101.clone("dm_f101_round_f_v2")

LOAN_HOLIDAY_MART = Table(
    "dm",
    "loan_holiday_info",
    (
        Field("deal_rk", "bigint"),
        *_EFFECTIVE_DATES,
        *fields("bigint", "agreement_rk", "client_rk", "department_rk", "product_rk"),
        *fields("string", "product_name", "deal_type_cd"),
        Field("deal_start_date", "date"),
        *fields("string", "deal_name", "deal_number"),
        Field("deal_sum", MONEY),
        *HOLIDAY_TERMS,
    ),
)

BALANCE_TURNOVER_MART = Table(
    "dm",
    "account_balance_turnover",
    (
        Field("account_rk", "bigint"),
        Field("currency_name", "string"),
        Field("department_rk", "bigint"),
        Field("effective_date", "date"),
        *fields(MONEY, "account_in_sum", "account_out_sum"),
    ),
    key=("account_rk", "effective_date"),
)

HOLIDAY_SCORES = Table(
    "dm",
    "holiday_scores",
    (
        Field("deal_rk", "bigint"),
        Field("had_holiday", "boolean"),
        Field("score", "double"),
    ),
    key=("deal_rk",),
)

CURRENT_BALANCES = Table(
    "dm",
    "current_balances",
    (Field("account_rk", "bigint"), *fields(MONEY, "balance_out", "balance_out_rub")),
    key=("account_rk",),
)

DISTINCT_POSTINGS = Table(
    "dm",
    "distinct_postings",
    (
        Field("oper_date", "date"),
        *fields("bigint", "credit_account_rk", "debet_account_rk"),
        *fields(MONEY, "credit_amount", "debet_amount"),
        Field("copy_count", "bigint"),
        Field("first_received_at", "timestamp_ntz"),
    ),
    key=(
        "oper_date",
        "credit_account_rk",
        "debet_account_rk",
        "credit_amount",
        "debet_amount",
    ),
    day_column="oper_date",
)

HOURLY_ARRIVALS = Table(
    "audit",
    "hourly_arrivals",
    (
        Field("hour_start", "timestamp_ntz"),
        *fields("bigint", "posting_count", "late_count"),
        Field("max_delay_days", "int"),
    ),
    key=("hour_start",),
)

QUARANTINE = Table(
    "audit",
    "bad_records",
    (*FEED_RECORDS.fields, Field("reason", "string")),
    key=FEED_RECORDS.key,
)

KEYLESS_DEALS = Table("audit", "keyless_deals", DEALS.fields, key=("row_seq",))

REPEATED_CLIENTS = Table(
    "audit",
    "repeated_clients",
    (
        Field("client_rk", "bigint"),
        Field("effective_from_date", "date"),
        Field("row_count", "bigint"),
    ),
)

CONTINUITY_BREAKS = Table(
    "audit",
    "continuity_breaks",
    (
        Field("account_rk", "bigint"),
        Field("effective_date", "date"),
        *fields(MONEY, "account_in_sum", "prev_out_sum"),
    ),
)

CURRENT_BREAKS = Table(
    "audit",
    "current_breaks",
    (*CONTINUITY_BREAKS.fields, Field("month", "date")),
    day_column="month",
)

LOAN_FINDINGS = Table(
    "audit",
    "loan_findings",
    (
        *fields("string", "table_name", "finding"),
        Field("key_rk", "bigint"),
        Field("key_date", "date"),
        Field("row_count", "bigint"),
    ),
)

LOAN_MART_FINDINGS = Table(
    "audit",
    "loan_mart_findings",
    (
        Field("finding", "string"),
        Field("date_value", "date"),
        Field("product_rk", "bigint"),
        Field("product_name", "string"),
        Field("row_count", "bigint"),
    ),
)

SOURCE_TABLES = (
    SNAPSHOTS,
    POSTINGS,
    ACCOUNTS,
    CURRENCIES,
    RATES,
    CHART,
    DAILY_BALANCES,
    DEALS,
    HOLIDAYS,
    PRODUCTS,
    CLIENTS,
)

DERIVED_TABLES = (
    TURNOVER_MART,
    BALANCE_MART,
    FORM_101,
    FORM_101_COPY,
    LOAN_HOLIDAY_MART,
    BALANCE_TURNOVER_MART,
    HOLIDAY_SCORES,
    CURRENT_BALANCES,
    DISTINCT_POSTINGS,
    HOURLY_ARRIVALS,
    QUARANTINE,
    KEYLESS_DEALS,
    REPEATED_CLIENTS,
    CONTINUITY_BREAKS,
    CURRENT_BREAKS,
    LOAN_FINDINGS,
    LOAN_MART_FINDINGS,
)

TABLES = {table.name: table for table in (*SOURCE_TABLES, *DERIVED_TABLES)}
