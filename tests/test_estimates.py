"""Tests that approximate aggregates stay within their documented error bounds."""

from bisect import bisect_left, bisect_right
from datetime import date

from tests.comparing import connect_duckdb, collect_sorted_rows
from tillwatch.plain_sql import load_statement
from tillwatch.reports import estimates
from tillwatch.reports.queries import approx_active_cards, approx_amount_quantiles
from tillwatch.sources.tables import TableReader
from tillwatch.streaming.queries import approx_heavy_hitters

CARD_COUNTS_SQL = "count(*), count(DISTINCT card_id), count(DISTINCT card_id) FILTER (status = 'FRAUD')"
GEOCODED_TRANSACTIONS_SQL = f"""
    FROM ({load_statement("timed_ledger")}) JOIN ({load_statement("known_postcodes")}) USING (postcode)
    WHERE card_id IS NOT NULL AND txn_ts IS NOT NULL AND state_name IS NOT NULL"""


def assert_close_card_counts(actual, exact):
    actual, exact = ({row[:-3]: row[-3:] for row in rows} for rows in (actual, exact))
    assert exact and actual.keys() == exact.keys()
    for group, (row_count, *card_counts) in exact.items():
        assert actual[group][0] == row_count
        for estimate, count in zip(actual[group][1:], card_counts):
            assert abs(estimate - count) <= (max(2, 0.05 * count) if count else 0)


def test_active_cards_by_day_month_and_all_time(spark, sample_dir):
    periods = "unnest([strftime(txn_ts, '%Y-%m-%d'), strftime(txn_ts, '%Y-%m'), 'all'])"
    exact_sql = f"SELECT state_name, period, {CARD_COUNTS_SQL} FROM (SELECT *, {periods} AS period {GEOCODED_TRANSACTIONS_SQL}) GROUP BY 1, 2"
    assert_close_card_counts(
        collect_sorted_rows(approx_active_cards(spark, sample_dir)),
        connect_duckdb(sample_dir).sql(exact_sql).fetchall(),
    )


def test_active_cards_for_date_range(spark, sample_dir):
    tables = TableReader(spark, sample_dir)
    sketches = estimates.daily_card_sketches(tables.ledger, tables.postcodes)
    actual = estimates.active_cards_between(
        sketches, date(2024, 2, 20), date(2024, 3, 5)
    )
    date_filter = "txn_ts::DATE BETWEEN '2024-02-20' AND '2024-03-05'"
    exact_sql = f"SELECT state_name, {CARD_COUNTS_SQL} {GEOCODED_TRANSACTIONS_SQL} AND {date_filter} GROUP BY 1"
    assert_close_card_counts(
        collect_sorted_rows(actual),
        connect_duckdb(sample_dir).sql(exact_sql).fetchall(),
    )


def test_quantiles_are_observed_amounts_within_rank_tolerance(spark, sample_dir):
    amounts_sql = """
        SELECT status, postcode, list(amount ORDER BY amount) FROM card_transactions
        WHERE status IN ('GENUINE', 'FRAUD') AND isfinite(amount)
        GROUP BY GROUPING SETS ((status, postcode), (status)) HAVING postcode IS NOT NULL OR grouping(postcode) = 1"""
    exact = {
        (status, postcode): amounts
        for status, postcode, amounts in connect_duckdb(sample_dir)
        .sql(amounts_sql)
        .fetchall()
    }
    actual = collect_sorted_rows(approx_amount_quantiles(spark, sample_dir))
    assert len(actual) == len(exact)
    for status, postcode, size, *quantiles in actual:
        amounts = exact[status, postcode]
        assert size == len(amounts) and quantiles == sorted(quantiles)
        for probability, amount in zip(estimates.QUANTILES.values(), quantiles):
            tolerance = 0.002 * size + 1
            assert amount in amounts
            assert (
                bisect_left(amounts, amount) + 1 - tolerance
                <= probability * size
                <= bisect_right(amounts, amount) + tolerance
            )


def test_heavy_hitters_include_frequent_keys_and_exclude_infrequent_keys(
    spark, sample_dir
):
    keys_sql = f"""
        SELECT * FROM (
            SELECT unnest(['card', 'terminal', 'postcode']) AS key_type, unnest([card_id, pos_id, postcode]) AS key_id
            FROM ({load_statement("parse_transactions")})) WHERE key_id IS NOT NULL"""
    counts_sql = f"SELECT *, count(*), sum(count(*)) OVER (PARTITION BY key_type) FROM ({keys_sql}) GROUP BY 1, 2"
    exact = {
        (key_type, key): (count, total)
        for key_type, key, count, total in connect_duckdb(sample_dir)
        .sql(counts_sql)
        .fetchall()
    }
    actual = {
        row[:2]: row[2:]
        for row in collect_sorted_rows(approx_heavy_hitters(spark, sample_dir))
    }
    assert actual.keys() >= {
        key for key, (count, total) in exact.items() if count >= 0.005 * total
    }
    for key, (estimate, total) in actual.items():
        assert total == exact[key][1]
        assert exact[key][0] >= 0.004 * total
        assert abs(estimate - exact[key][0]) <= 0.001 * total
