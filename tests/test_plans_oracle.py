"""Word, text, balance, colour, enrichment, greeting and abbreviation queries
against independently written SQL over the same tables."""

from __future__ import annotations

import pytest

from conftest import data_dir, duck_for
from oracle import assert_same_rows
from tidewell.plans import balances, colours, enrichment, greetings, landing, letters, reports, stores, text, words

CASES = [
    (words.word_key_counts, words.WORD_KEY_COUNTS_SQL),
    (words.word_value_counts, words.WORD_VALUE_COUNTS_SQL),
    (words.word_reduce_concat, words.WORD_REDUCE_CONCAT_SQL),
    (words.word_distinct_sets, words.WORD_DISTINCT_SETS_SQL),
    (words.word_table_latest, words.WORD_TABLE_LATEST_SQL),
    (words.current_words, words.CURRENT_WORDS_SQL),
    (words.word_tumbling_counts, words.WORD_TUMBLING_COUNTS_SQL),
    (words.word_hopping_counts, words.WORD_HOPPING_COUNTS_SQL),
    (words.word_tumbling_final, words.WORD_TUMBLING_FINAL_SQL),
    (words.word_sliding_counts, words.WORD_SLIDING_COUNTS_SQL),
    (text.word_count, text.WORD_COUNT_SQL),
    (text.word_count_updates, text.WORD_COUNT_UPDATES_SQL),
    (balances.txn_fields, balances.TXN_FIELDS_SQL),
    (balances.account_balances, balances.ACCOUNT_BALANCES_SQL),
    (balances.balance_updates, balances.BALANCE_UPDATES_SQL),
    (colours.colour_line_parse, colours.COLOUR_LINE_PARSE_SQL),
    (colours.colour_choice_table, colours.COLOUR_CHOICE_TABLE_SQL),
    (colours.favourite_colour_count, colours.FAVOURITE_COLOUR_COUNT_SQL),
    (colours.colour_count_updates, colours.COLOUR_COUNT_UPDATES_SQL),
    (enrichment.purchase_enrichment, enrichment.PURCHASE_ENRICHMENT_SQL),
    (enrichment.purchase_user_asof_inner, enrichment.PURCHASE_USER_ASOF_INNER_SQL),
    (enrichment.purchase_snapshot_inner, enrichment.PURCHASE_SNAPSHOT_INNER_SQL),
    (enrichment.purchase_snapshot_left, enrichment.PURCHASE_SNAPSHOT_LEFT_SQL),
    (greetings.greeting_decode, greetings.GREETING_DECODE_SQL),
    (greetings.greeting_reject_budget, greetings.GREETING_REJECT_BUDGET_SQL),
    (greetings.greeting_feed_merge, greetings.GREETING_FEED_MERGE_SQL),
    (greetings.message_cleanup, greetings.MESSAGE_CLEANUP_SQL),
    (greetings.message_uppercase, greetings.MESSAGE_UPPERCASE_SQL),
    (greetings.message_characters, greetings.MESSAGE_CHARACTERS_SQL),
    (stores.store_dimension_history, stores.STORE_DIMENSION_HISTORY_SQL),
    (greetings.greeting_rejects, greetings.GREETING_REJECTS_SQL),
    (letters.abbreviation_description_changes, letters.ABBREVIATION_DESCRIPTION_CHANGES_SQL),
    (landing.log_offset_gaps, landing.LOG_OFFSET_GAPS_SQL),
    (reports.store_daily_sales, reports.STORE_DAILY_SALES_SQL),
    (reports.late_order_corrections, reports.LATE_ORDER_CORRECTIONS_SQL),
    (reports.order_repeat_audit, reports.ORDER_REPEAT_AUDIT_SQL),
    (letters.abbreviation_description_join, letters.ABBREVIATION_DESCRIPTION_JOIN_SQL),
    (letters.abbreviation_description_interval_join, letters.ABBREVIATION_DESCRIPTION_INTERVAL_JOIN_SQL),
]


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_checking_sql(spark, dataset, query, sql):
    path = data_dir(dataset)
    assert_same_rows(query(spark, path), duck_for(path), sql)
