"""DuckDB statements of the final results the streaming jobs publish."""

from __future__ import annotations

from critica.plans.feed_sql import CURRENT_CATALOG, CURRENT_REVIEWS, HITS, STRICT, WEIGHTED

FIRST_DELIVERIES = """(SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY review_id ORDER BY ingested_at) AS rn FROM product_reviews)
  WHERE rn = 1)"""

STREAMING_REVIEW_DEDUP_SQL = f"""
SELECT f.review_id, f.product_id, f.ingested_at AS first_ingested_at, c.n AS deliveries
FROM {FIRST_DELIVERIES} f JOIN (SELECT review_id, count(*) AS n FROM product_reviews GROUP BY 1) c USING (review_id)
"""

STREAMING_REVIEW_COUNTS_BY_DAY_SQL = f"""
SELECT (DATE '1970-01-01' + CAST(floor(review_time / 86400) AS INTEGER)) AS day, count(*) AS review_count
FROM {FIRST_DELIVERIES} GROUP BY 1
"""

STREAMING_EXPENSIVE_LEADERBOARD_SQL = f"""
SELECT rank::INTEGER AS rank, product_id, mentions FROM (
  SELECT row_number() OVER (ORDER BY mentions DESC, product_id) AS rank, * FROM (
    SELECT product_id, sum({HITS})::BIGINT AS mentions FROM {FIRST_DELIVERIES} GROUP BY 1 HAVING sum({HITS}) > 0))
WHERE rank <= 10
"""

STREAMING_KEYWORD_ALERTS_SQL = f"""
SELECT product_id, ingested_at AS alert_at, running::BIGINT AS mentions_at_alert FROM (
  SELECT product_id, ingested_at, hits,
         sum(hits) OVER (PARTITION BY product_id ORDER BY ingested_at, review_id) AS running
  FROM (SELECT product_id, ingested_at, review_id, {HITS} AS hits FROM {FIRST_DELIVERIES}))
WHERE running >= 25 AND running - hits < 25
"""

STREAMING_PRODUCT_SCORES_SQL = f"""
SELECT product_id, CASE WHEN isnan(avg(w)) THEN NULL ELSE round(avg(w), 6) END AS score, count(*) AS scored_reviews
FROM (SELECT product_id, {WEIGHTED} AS w FROM (
        SELECT product_id, coalesce({STRICT.format(c='helpful_votes')}, 0) AS h,
               coalesce({STRICT.format(c='total_votes')}, 0) AS t, {STRICT.format(c='rating')} AS r
        FROM {CURRENT_REVIEWS}) WHERE r IS NOT NULL)
GROUP BY 1
"""

CATALOG_CHANGE_STREAM_SQL = f"SELECT * FROM {CURRENT_CATALOG}"

_REVIEW_FIELDS = """
SELECT line_id, dump_file, f[1] AS source_review, f[2] AS product_id,
       CASE WHEN f[4] IS NOT NULL THEN coalesce(CASE WHEN regexp_matches(f[4], '^[+-]?[0-9]+$') THEN TRY_CAST(f[4] AS INTEGER) END, 0) END AS helpful_votes,
       CASE WHEN f[5] IS NOT NULL THEN coalesce(CASE WHEN regexp_matches(f[5], '^[+-]?[0-9]+$') THEN TRY_CAST(f[5] AS INTEGER) END, 0) END AS total_votes,
       f[6] AS review_text,
       CASE WHEN regexp_matches(f[7], '^[+-]?[0-9]+$') THEN TRY_CAST(f[7] AS INTEGER) END AS rating,
       f[10] AS review_date
FROM (SELECT line_id, dump_file, {split} AS f FROM review_lines)
"""

REVIEW_DUMP_INCREMENTAL_LOAD_SQL = _REVIEW_FIELDS.format(split="regexp_extract_all(line, '[^|]+')")
PARSE_REVIEW_LINES_SQL = f"SELECT * EXCLUDE (dump_file) FROM ({REVIEW_DUMP_INCREMENTAL_LOAD_SQL})"
PARSE_REVIEW_LINES_LITERAL_SQL = (
    "SELECT * EXCLUDE (dump_file) FROM (" + _REVIEW_FIELDS.format(split="string_split(line, '|||')") + ")"
)
