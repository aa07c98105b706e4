from __future__ import annotations

import pytest

from ledgerspark import tables
from ledgerspark.cli import main
from tests.support import (
    assert_matches_duckdb,
    assert_rows_equal,
    run_sql,
    write_tables,
)
from tests.two_accounts import TWO_ACCOUNTS


@pytest.fixture
def run(warehouse):
    return lambda command, *args: main([command, warehouse.root, *map(str, args)])


def write_csv_deliveries(data_dir, deliveries_dir):
    statement = """
        select delivery_no, feed, header_line, list(raw_record order by line_id) from feed_records group by all
    """
    for delivery_no, feed, header, records in run_sql(data_dir, statement)[1]:
        (deliveries_dir / str(delivery_no)).mkdir(parents=True, exist_ok=True)
        (deliveries_dir / str(delivery_no) / f"{feed}.csv").write_bytes(
            b"\n".join([header.encode(), *filter(None, records)])
        )


def test_end_to_end_from_csv_to_exported_report(
    warehouse, run, data_root, tmp_path, capsys
):
    data_dir = data_root / "sf0.001"
    deliveries_dir = tmp_path / "deliveries"
    report_path = tmp_path / "form.csv"
    write_csv_deliveries(data_dir, deliveries_dir)

    assert run("create", "--adopt", data_dir) == 0
    assert run("close-month", deliveries_dir, "2018-02-01", report_path) == 1
    assert "deliveries with a refused file: " in capsys.readouterr().err
    assert run("load-file", "f101", report_path) == 0
    assert run("restore-loans", deliveries_dir) == 1

    assert_matches_duckdb(
        warehouse.read(tables.FORM_101_COPY), data_dir, "month_end_close"
    )
    assert_matches_duckdb(
        warehouse.read(tables.LOAN_HOLIDAY_MART), data_dir, "loan_holiday_restore"
    )


def test_nightly_commands_and_sql(spark, run, tmp_path):
    commands = [
        ("create", "--adopt", write_tables(tmp_path / "data", TWO_ACCOUNTS)),
        ("seed", "2017-12-31"),
        ("turnover", "2018-01-01", "2018-01-31"),
        ("balances", "2018-01-01"),
        ("backfill", "2018-01-01", "2018-01-31"),
        ("form-101", "2018-02-01"),
        (
            "sql",
            "select ledger_account, balance_out_total from dm_f101_round_f",
            "--output",
            tmp_path / "result",
        ),
    ]
    assert [run(*command) for command in commands] == [0] * len(commands)
    assert_rows_equal(
        spark.read.parquet(str(tmp_path / "result")), [("11111", 140), ("22222", 540)]
    )


def test_queries_accept_parameters_and_do_not_modify_warehouse(
    spark, warehouse, run, tmp_path, capsys
):
    def run_query(name, *parameters):
        assert (
            main(
                [
                    "query",
                    name,
                    warehouse.root,
                    *parameters,
                    "--output",
                    str(tmp_path / name),
                ]
            )
            == 0
        )
        return spark.read.parquet(str(tmp_path / name))

    run("create", "--adopt", write_tables(tmp_path / "data", TWO_ACCOUNTS))
    dormant_df = run_query("dormant_accounts", "period=2018-02-01..2018-02-28")
    assert_rows_equal(dormant_df.drop("account_number"), [(1, "2018-01-03", 56)])
    turnover_df = run_query("account_turnover_mart", "period=2018-01-03")
    assert_rows_equal(
        turnover_df, [("2018-01-03", 1, 60, 60, 0, 0), ("2018-01-03", 2, 0, 0, 1, 60)]
    )
    assert (
        warehouse.read(tables.TURNOVER_MART).isEmpty()
        and warehouse.log.runs().isEmpty()
    )

    assert main(["query", "dormant_accounts", warehouse.root, "day=2018-02-01"]) == 1
    assert "it takes: period" in capsys.readouterr().err
    assert main(["queries"]) == 0
    assert "dormant_accounts period=2018-03-01..2018-03-31" in capsys.readouterr().out


def test_loads_named_files_and_audits_loan_mart(warehouse, run, tmp_path, capsys):
    # The product is synthetic test data.
    (tmp_path / "list.csv").write_text(
        'product_rk,effective_from_date,product_name\n1,2018-01-01,"two\nlines"\n'
    )
    assert (
        run("create"),
        run("load-files", tmp_path, "rd_product=list.csv"),
        run("audit-loans"),
    ) == (0, 0, 0)
    assert run("load-files", tmp_path, "products=list.csv") == 1
    assert "no feeds named: products" in capsys.readouterr().err
    assert_rows_equal(
        warehouse.read(tables.PRODUCTS), [(1, "two\nlines", "2018-01-01", None)]
    )
    assert_rows_equal(
        warehouse.read(tables.LOAN_MART_FINDINGS), [("size", None, None, None, 0)]
    )


def test_reports_file_rejection_reason(run, tmp_path, capsys):
    # The invalid date is synthetic test data.
    (tmp_path / "rates.csv").write_text(
        "data_actual_date;currency_rk\n2018-01-01;1\n2018-02-30;1\n"
    )
    assert run("load-file", "md_exchange_rate_d", tmp_path / "rates.csv") == 1
    assert "the first at line 3 (date)" in capsys.readouterr().err
    assert run("history", "DS.MD_EXCHANGE_RATE_D") == 0
    assert "ERROR" in capsys.readouterr().out
