"""The dump and stage jobs against DuckDB statements of the same results."""

from __future__ import annotations

import pytest

from critica.plans import dump_jobs, stage_jobs
from tests.compare import assert_same, duckdb_result

CASES = [
    (dump_jobs.busiest_review_dates, dump_jobs.BUSIEST_REVIEW_DATES_SQL),
    (dump_jobs.product_weighted_scores, dump_jobs.PRODUCT_WEIGHTED_SCORES_SQL),
    (dump_jobs.product_scores_skip_unvoted, dump_jobs.PRODUCT_SCORES_SKIP_UNVOTED_SQL),
    (dump_jobs.product_mean_weighted_ratings, dump_jobs.PRODUCT_MEAN_WEIGHTED_RATINGS_SQL),
    (dump_jobs.product_keyword_mentions, dump_jobs.PRODUCT_KEYWORD_MENTIONS_SQL),
    (dump_jobs.product_mentions_word_match, dump_jobs.PRODUCT_MENTIONS_WORD_MATCH_SQL),
    (dump_jobs.parse_catalog_lines, dump_jobs.PARSE_CATALOG_LINES_SQL),
    (dump_jobs.product_titles, dump_jobs.PRODUCT_TITLES_SQL),
    (dump_jobs.catalog_categories_quoted, dump_jobs.CATALOG_CATEGORIES_QUOTED_SQL),
    (dump_jobs.product_category_rows, dump_jobs.PRODUCT_CATEGORY_ROWS_SQL),
    (dump_jobs.top_products_per_category, dump_jobs.TOP_PRODUCTS_PER_CATEGORY_SQL),
    (dump_jobs.top_products_per_category_skip_unvoted, dump_jobs.TOP_PRODUCTS_PER_CATEGORY_SKIP_UNVOTED_SQL),
    (dump_jobs.catalog_lines_quoted_leaders, dump_jobs.CATALOG_LINES_QUOTED_LEADERS_SQL),
    (dump_jobs.product_keyword_mentions_literal, dump_jobs.PRODUCT_KEYWORD_MENTIONS_LITERAL_SQL),
    (dump_jobs.most_called_expensive, dump_jobs.MOST_CALLED_EXPENSIVE_SQL),
    (stage_jobs.split_staged_feed, stage_jobs.SPLIT_STAGED_FEED_SQL),
    (stage_jobs.category_score_join, stage_jobs.CATEGORY_SCORE_JOIN_SQL),
    (stage_jobs.category_top_five_report, stage_jobs.CATEGORY_TOP_FIVE_REPORT_SQL),
    (stage_jobs.category_running_top_five, stage_jobs.CATEGORY_RUNNING_TOP_FIVE_SQL),
    (stage_jobs.expensive_items_report, stage_jobs.EXPENSIVE_ITEMS_REPORT_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_sql(spark, query, sql, folder):
    import os

    from tests.conftest import data_root

    path = os.path.join(data_root(), folder)
    assert_same(query(spark, path), duckdb_result(path, sql))
