"""DuckDB statements of what the typed-feed queries return.

They state each result directly over the raw tables (``product_reviews``,
``catalog_entries``), without the library's code, so the tests can compare the
Spark plans against an independent formulation.
"""

from __future__ import annotations

from critica.functions.text import PRICE_KEYWORDS

CURRENT_REVIEWS = """(SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY review_id ORDER BY ingested_at DESC) AS rn
  FROM product_reviews) WHERE rn = 1)"""

STARS = "CASE WHEN rating IN ('1', '2', '3', '4', '5') THEN CAST(rating AS INTEGER) END"
STRICT = "CASE WHEN regexp_matches({c}, '^[+-]?[0-9]+$') THEN TRY_CAST({c} AS INTEGER) END"
DIGITS = "coalesce(CASE WHEN regexp_matches({c}, '^[0-9]+$') THEN TRY_CAST({c} AS BIGINT) END, 0)"
DAY = "(DATE '1970-01-01' + CAST(floor(review_time / 86400) AS INTEGER))"
MONTH = f"CAST(date_trunc('month', {DAY}) AS DATE)"
CLEAN = (
    "regexp_replace(replace(replace(replace(replace({c}, 'u''', ''), '[[', ''), ']]', ''), '''', ''), "
    "'^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g')"
)
ANY_HIT = "coalesce(" + " OR ".join(f"contains(lower(review_text), '{k}')" for k in PRICE_KEYWORDS) + ", false)"
HITS = "coalesce(" + " + ".join(f"CAST(contains(lower(review_text), '{k}') AS INTEGER)" for k in PRICE_KEYWORDS) + ", 0)"
WEIGHTED = """CASE WHEN t = 0 THEN
    CASE WHEN h = 0 OR r = 0 THEN 'NaN'::DOUBLE WHEN (h > 0) = (r > 0) THEN 'Infinity'::DOUBLE
         ELSE '-Infinity'::DOUBLE END
  ELSE (2.0 * h - t) / t * r END"""

CURRENT_CATALOG = f"""(SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY updated_at DESC, title DESC NULLS LAST,
         brand DESC NULLS LAST, price DESC NULLS LAST, image_url DESC NULLS LAST,
         sales_rank DESC NULLS LAST, categories_raw DESC NULLS LAST) AS rn
  FROM (SELECT * REPLACE ({CLEAN.format(c='product_id')} AS product_id, {CLEAN.format(c='title')} AS title)
        FROM catalog_entries)
  WHERE product_id <> '') WHERE rn = 1)"""

PRODUCT_CATEGORIES = f"""(SELECT DISTINCT product_id, m[3:len(m) - 1] AS category
  FROM (SELECT product_id, unnest(regexp_extract_all(categories_raw, 'u''[^'']*''|u"[^"]*"')) AS m
        FROM {CURRENT_CATALOG}))"""

FACTS = f"""(SELECT product_id, count(*) AS reviews, count({STARS}) AS rated, sum({STARS}) AS star_sum,
         count(CASE WHEN {STARS} = 5 THEN 1 END) AS five_star,
         count(CASE WHEN {ANY_HIT} THEN 1 END) AS hit_reviews, sum({HITS}) AS mentions
  FROM {CURRENT_REVIEWS} GROUP BY product_id)"""

REVIEW_WEIGHTED_RATINGS_SQL = f"""
SELECT review_id, product_id, CASE WHEN isnan(w) THEN NULL ELSE w END AS weighted_rating FROM (
  SELECT review_id, product_id, {WEIGHTED} AS w FROM (
    SELECT review_id, product_id, coalesce({STRICT.format(c='helpful_votes')}, 0) AS h,
           coalesce({STRICT.format(c='total_votes')}, 0) AS t, {STRICT.format(c='rating')} AS r
    FROM {CURRENT_REVIEWS}) WHERE r IS NOT NULL)
"""

REVIEW_KEYWORD_HITS_SQL = f"""
SELECT review_id, product_id, CAST({HITS} AS INTEGER) AS keyword_hits FROM {CURRENT_REVIEWS}
"""

REVIEW_VOLUME_BY_DAY_SQL = f"""
SELECT {DAY} AS day, count(*) AS review_count, count(DISTINCT product_id) AS product_count
FROM {CURRENT_REVIEWS} GROUP BY 1
"""

MONTHLY_PRODUCT_REVIEW_COUNTS_SQL = f"""
SELECT product_id, {MONTH} AS month, count(*) AS review_count, count({STARS}) AS rated_count,
       avg({STARS}) AS mean_stars
FROM {CURRENT_REVIEWS} GROUP BY 1, 2
"""

LATE_ARRIVALS_SQL = """
SELECT CAST(date_trunc('month', CAST(ingested_at AS TIMESTAMP)) AS DATE) AS month, count(*) AS deliveries,
       count(CASE WHEN epoch_us(ingested_at) / 1e6 - review_time > 172800 THEN 1 END) AS late_deliveries,
       CAST(floor(max(epoch_us(ingested_at) / 1e6 - review_time) / 86400) AS BIGINT) AS max_delay_days
FROM product_reviews GROUP BY 1
"""

PRODUCT_RATING_SUMMARY_SQL = f"""
SELECT product_id, count(*) AS review_count,
       count(CASE WHEN {STARS} = 1 THEN 1 END) AS stars_1, count(CASE WHEN {STARS} = 2 THEN 1 END) AS stars_2,
       count(CASE WHEN {STARS} = 3 THEN 1 END) AS stars_3, count(CASE WHEN {STARS} = 4 THEN 1 END) AS stars_4,
       count(CASE WHEN {STARS} = 5 THEN 1 END) AS stars_5, avg({STARS}) AS mean_stars,
       sum({DIGITS.format(c='helpful_votes')})::BIGINT AS helpful_votes,
       sum({DIGITS.format(c='total_votes')})::BIGINT AS total_votes
FROM {CURRENT_REVIEWS} GROUP BY 1
"""

PRODUCT_HELPFULNESS_SQL = f"""
SELECT product_id, h AS helpful_votes, t AS total_votes, voted AS voted_reviews,
       CASE WHEN t <> 0 THEN h / t END AS helpful_share FROM (
  SELECT product_id, sum({DIGITS.format(c='helpful_votes')})::BIGINT AS h,
         sum({DIGITS.format(c='total_votes')})::BIGINT AS t,
         count(CASE WHEN {DIGITS.format(c='total_votes')} > 0 THEN 1 END) AS voted
  FROM {CURRENT_REVIEWS} GROUP BY 1)
"""

MOST_HELPFUL_REVIEW_PER_PRODUCT_SQL = f"""
SELECT product_id, review_id, h AS helpful_votes, t AS total_votes FROM (
  SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY h DESC, t DESC, review_id) AS rk FROM (
    SELECT product_id, review_id, {DIGITS.format(c='helpful_votes')} AS h, {DIGITS.format(c='total_votes')} AS t
    FROM {CURRENT_REVIEWS}) WHERE h >= 1)
WHERE rk = 1
"""

FIRST_REVIEWS_PER_PRODUCT_SQL = f"""
SELECT product_id, position::INTEGER AS position, review_id, reviewer_id, stars, review_time FROM (
  SELECT product_id, row_number() OVER (PARTITION BY product_id ORDER BY review_time, review_id) AS position,
         review_id, reviewer_id, {STARS} AS stars, to_timestamp(review_time)::TIMESTAMP AS review_time
  FROM {CURRENT_REVIEWS})
WHERE position <= 3
"""

PRODUCT_RUNNING_RATING_SQL = f"""
SELECT review_id, product_id, stars,
       count(*) OVER w AS running_count, avg(stars) OVER w AS running_mean,
       lag(stars) OVER (PARTITION BY product_id ORDER BY review_time, review_id) AS previous_stars
FROM (SELECT review_id, product_id, review_time, {STARS} AS stars FROM {CURRENT_REVIEWS}) WHERE stars IS NOT NULL
WINDOW w AS (PARTITION BY product_id ORDER BY review_time, review_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""

REVIEW_BURSTS_SQL = f"""
WITH d AS (SELECT product_id, CAST(floor(review_time / 86400) AS BIGINT) AS dn, count(*) AS review_count
           FROM {CURRENT_REVIEWS} GROUP BY 1, 2)
SELECT product_id, DATE '1970-01-01' + CAST(dn AS INTEGER) AS day, review_count, trailing_mean FROM (
  SELECT *, coalesce(sum(review_count) OVER (PARTITION BY product_id ORDER BY dn
                                             RANGE BETWEEN 28 PRECEDING AND 1 PRECEDING), 0) / 28.0 AS trailing_mean
  FROM d)
WHERE review_count >= 10 AND review_count >= 5 * trailing_mean
"""

REVIEWER_ACTIVITY_SQL = f"""
SELECT reviewer_id, count(*) AS review_count, count(DISTINCT product_id) AS distinct_products,
       to_timestamp(min(review_time))::TIMESTAMP AS first_review,
       to_timestamp(max(review_time))::TIMESTAMP AS last_review, avg({STARS}) AS mean_stars
FROM {CURRENT_REVIEWS} GROUP BY 1
"""

TOP_REVIEWERS_SQL = f"""
SELECT rank::INTEGER AS rank, reviewer_id, review_count, helpful_votes FROM (
  SELECT row_number() OVER (ORDER BY review_count DESC, reviewer_id) AS rank, * FROM (
    SELECT reviewer_id, count(*) AS review_count, sum({DIGITS.format(c='helpful_votes')})::BIGINT AS helpful_votes
    FROM {CURRENT_REVIEWS} GROUP BY 1))
WHERE rank <= 100
"""

REPEAT_REVIEWER_PRODUCT_SQL = f"""
SELECT reviewer_id, product_id, count(*) AS reviews, to_timestamp(min(review_time))::TIMESTAMP AS first_review,
       to_timestamp(max(review_time))::TIMESTAMP AS last_review
FROM {CURRENT_REVIEWS} GROUP BY 1, 2 HAVING count(*) >= 2
"""

REVIEWER_REVIEW_SESSIONS_SQL = f"""
WITH o AS (SELECT reviewer_id, product_id, review_time, review_id,
                  lag(review_time) OVER (PARTITION BY reviewer_id ORDER BY review_time, review_id) AS prev
           FROM {CURRENT_REVIEWS}),
s AS (SELECT *, sum(CASE WHEN prev IS NULL OR review_time - prev > 1800 THEN 1 ELSE 0 END)
                  OVER (PARTITION BY reviewer_id ORDER BY review_time, review_id) AS sid FROM o)
SELECT reviewer_id, to_timestamp(min(review_time))::TIMESTAMP AS session_start,
       to_timestamp(max(review_time))::TIMESTAMP AS session_end, count(*) AS reviews,
       count(DISTINCT product_id) AS products
FROM s GROUP BY reviewer_id, sid
"""

REVIEW_LENGTH_BY_RATING_SQL = f"""
SELECT stars, count(*) AS reviews,
       count(CASE WHEN review_text IS NULL OR regexp_matches(review_text, '^\\s*$') THEN 1 END) AS empty_reviews,
       avg(coalesce(length(review_text), 0)) AS mean_chars, max(coalesce(length(review_text), 0))::INTEGER AS max_chars
FROM (SELECT {STARS} AS stars, review_text FROM {CURRENT_REVIEWS}) WHERE stars IS NOT NULL GROUP BY 1
"""

KEYWORD_COOCCURRENCE_SQL = f"""
WITH k(word) AS (VALUES {", ".join(f"('{k}')" for k in PRICE_KEYWORDS)})
SELECT a.word AS keyword_a, b.word AS keyword_b, count(*) AS reviews
FROM {CURRENT_REVIEWS} r, k a, k b
WHERE a.word < b.word AND contains(lower(r.review_text), a.word) AND contains(lower(r.review_text), b.word)
GROUP BY 1, 2
"""

KEYWORD_MENTIONS_BY_MONTH_SQL = f"""
WITH k(keyword) AS (VALUES {", ".join(f"('{k}')" for k in PRICE_KEYWORDS)}),
m AS (SELECT {MONTH} AS month, review_text FROM {CURRENT_REVIEWS})
SELECT month, keyword, count(CASE WHEN contains(lower(review_text), keyword) THEN 1 END) AS mention_reviews,
       (SELECT count(*) FROM m m2 WHERE m2.month = m.month) AS month_reviews
FROM m, k GROUP BY month, keyword
"""

CATEGORY_PATHS_SQL = f"""
SELECT product_id, (pi - 1)::INTEGER AS path_index, (d - 1)::INTEGER AS depth, names[d][3:len(names[d]) - 1] AS category
FROM (SELECT product_id, pi, regexp_extract_all(paths[pi], 'u''[^'']*''|u"[^"]*"') AS names
      FROM (SELECT product_id, paths, generate_subscripts(paths, 1) AS pi FROM (
              SELECT product_id,
                     regexp_extract_all(categories_raw, '\\[((?:u''[^'']*''|u"[^"]*"|[^\\[\\]''"])*)\\]') AS paths
              FROM {CURRENT_CATALOG}))),
     LATERAL (SELECT unnest(generate_series(1, len(names))) AS d)
"""

CATEGORY_PRODUCT_COUNTS_SQL = f"""
WITH leaves AS (
  SELECT DISTINCT product_id, names[len(names)][3:len(names[len(names)]) - 1] AS category FROM (
    SELECT product_id, regexp_extract_all(unnest(
             regexp_extract_all(categories_raw, '\\[((?:u''[^'']*''|u"[^"]*"|[^\\[\\]''"])*)\\]')),
             'u''[^'']*''|u"[^"]*"') AS names
    FROM {CURRENT_CATALOG}) WHERE len(names) > 0)
SELECT c.category, count(*) AS product_count,
       (SELECT count(*) FROM leaves l WHERE l.category = c.category) AS leaf_count
FROM {PRODUCT_CATEGORIES} c GROUP BY c.category
"""

CATEGORY_COOCCURRENCE_SQL = f"""
SELECT a.category AS category_a, b.category AS category_b, count(*) AS products
FROM {PRODUCT_CATEGORIES} a JOIN {PRODUCT_CATEGORIES} b ON a.product_id = b.product_id AND a.category < b.category
GROUP BY 1, 2
"""

CONFLICTING_CATALOG_TITLES_SQL = f"""
SELECT product_id, count(DISTINCT title) AS distinct_titles, arg_max(title, (updated_at, title)) AS latest_title
FROM (SELECT {CLEAN.format(c='product_id')} AS product_id, {CLEAN.format(c='title')} AS title, updated_at
      FROM catalog_entries)
WHERE title IS NOT NULL AND title <> ''
GROUP BY 1 HAVING count(DISTINCT title) >= 2
"""

REVIEWS_WITHOUT_CATALOG_SQL = f"""
SELECT product_id, count(*) AS review_count, to_timestamp(min(review_time))::TIMESTAMP AS first_review
FROM {CURRENT_REVIEWS}
WHERE product_id NOT IN (SELECT {CLEAN.format(c='product_id')} FROM catalog_entries)
GROUP BY 1
"""

CATALOG_PRODUCTS_WITHOUT_REVIEWS_SQL = f"""
SELECT product_id, title, updated_at FROM {CURRENT_CATALOG}
WHERE product_id NOT IN (SELECT product_id FROM product_reviews)
"""

CATEGORY_LEADERS_SQL = f"""
WITH s AS (
  SELECT product_id, round(avg(w), 6) AS score FROM (
    SELECT product_id, {WEIGHTED} AS w FROM (
      SELECT product_id, coalesce({STRICT.format(c='helpful_votes')}, 0) AS h,
             coalesce({STRICT.format(c='total_votes')}, 0) AS t, {STRICT.format(c='rating')} AS r
      FROM {CURRENT_REVIEWS}) WHERE r IS NOT NULL)
  GROUP BY 1 HAVING round(avg(w), 6) > 0 AND NOT isnan(round(avg(w), 6)))
SELECT category, rank::INTEGER AS rank, product_id, title, score FROM (
  SELECT c.category, c.product_id, k.title, s.score,
         row_number() OVER (PARTITION BY c.category ORDER BY s.score DESC, c.product_id) AS rank
  FROM {PRODUCT_CATEGORIES} c JOIN s USING (product_id) JOIN {CURRENT_CATALOG} k USING (product_id))
WHERE rank <= 5
"""

CATEGORY_RATING_SUMMARY_SQL = f"""
SELECT c.category, count(*) AS products, sum(f.reviews)::BIGINT AS review_count,
       sum(f.star_sum) / nullif(sum(f.rated), 0) AS mean_stars,
       sum(f.five_star) / nullif(sum(f.rated), 0) AS five_star_share
FROM {PRODUCT_CATEGORIES} c JOIN {FACTS} f USING (product_id) GROUP BY 1
"""

KEYWORD_MENTIONS_BY_CATEGORY_SQL = f"""
SELECT c.category, sum(f.reviews)::BIGINT AS review_count, sum(f.hit_reviews)::BIGINT AS hit_reviews,
       sum(f.hit_reviews) / sum(f.reviews) AS hit_share, count(CASE WHEN f.hit_reviews > 0 THEN 1 END) AS hit_products
FROM {PRODUCT_CATEGORIES} c JOIN {FACTS} f USING (product_id) GROUP BY 1
"""

PRICE_BAND_RATINGS_SQL = f"""
SELECT CASE WHEN price IS NULL THEN 'unknown' WHEN price < 10 THEN '0-10' WHEN price < 25 THEN '10-25'
            WHEN price < 50 THEN '25-50' WHEN price < 100 THEN '50-100' WHEN price < 250 THEN '100-250'
            ELSE '250+' END AS price_band,
       count(*) AS products, sum(f.reviews)::BIGINT AS review_count,
       sum(f.star_sum) / nullif(sum(f.rated), 0) AS mean_stars, sum(f.hit_reviews) / sum(f.reviews) AS hit_share
FROM {CURRENT_CATALOG} k JOIN {FACTS} f USING (product_id) GROUP BY 1
"""

BRAND_SCORECARD_SQL = f"""
SELECT brand, count(*) AS products, count(f.reviews) AS reviewed_products,
       coalesce(sum(f.reviews), 0)::BIGINT AS review_count,
       sum(f.star_sum) / nullif(sum(f.rated), 0) AS mean_stars, sum(f.hit_reviews) / nullif(sum(f.reviews), 0) AS hit_share
FROM {CURRENT_CATALOG} k LEFT JOIN {FACTS} f USING (product_id) WHERE brand IS NOT NULL GROUP BY 1
"""

PRICE_COMPLAINT_LEADERS_SQL = f"""
SELECT product_id, k.title, k.price, f.mentions::BIGINT AS mentions, f.hit_reviews AS mention_reviews
FROM {CURRENT_CATALOG} k JOIN {FACTS} f USING (product_id)
WHERE f.mentions > 0 ORDER BY f.mentions DESC, product_id LIMIT 10
"""

REVIEW_REJECTS_BY_REASON_SQL = f"""
WITH f AS (SELECT
  NOT coalesce(rating IN ('1', '2', '3', '4', '5'), false) AS bad_rating,
  coalesce(NOT (regexp_matches(helpful_votes, '^[0-9]+$') AND regexp_matches(total_votes, '^[0-9]+$')), true)
    OR coalesce(regexp_matches(helpful_votes, '^[0-9]+$') AND regexp_matches(total_votes, '^[0-9]+$')
                AND TRY_CAST(helpful_votes AS DECIMAL(38, 0)) > TRY_CAST(total_votes AS DECIMAL(38, 0)), false) AS bad_votes,
  (CASE WHEN regexp_matches(review_date, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}$') THEN TRY_CAST(review_date AS DATE) END) IS NULL AS bad_date,
  review_text IS NULL OR regexp_matches(review_text, '^\\s*$') AS bad_text,
  coalesce(regexp_matches(product_id, '^\\s|\\s$|\\p{{Ll}}'), false) AS bad_product
  FROM product_reviews)
SELECT 'rating' AS reason, count(CASE WHEN bad_rating THEN 1 END) AS row_count FROM f
UNION ALL SELECT 'votes', count(CASE WHEN bad_votes THEN 1 END) FROM f
UNION ALL SELECT 'date', count(CASE WHEN bad_date THEN 1 END) FROM f
UNION ALL SELECT 'text', count(CASE WHEN bad_text THEN 1 END) FROM f
UNION ALL SELECT 'product', count(CASE WHEN bad_product THEN 1 END) FROM f
UNION ALL SELECT 'repeat', (SELECT count(*) FROM product_reviews) - (SELECT count(*) FROM (SELECT DISTINCT * FROM product_reviews))
"""

REVIEW_UPSERT_SQL = f"SELECT * FROM {CURRENT_REVIEWS}"

CATALOG_UPSERT_SQL = f"SELECT * FROM {CURRENT_CATALOG}"

REVIEW_FEED_LOAD_SQL = f"""
SELECT review_id, reviewer_id, product_id, CAST(rating AS INTEGER) AS rating,
       CASE WHEN {STRICT.format(c='helpful_votes')} >= 0 THEN {STRICT.format(c='helpful_votes')} END AS helpful_votes,
       CASE WHEN {STRICT.format(c='total_votes')} >= 0 THEN {STRICT.format(c='total_votes')} END AS total_votes,
       summary, review_text, to_timestamp(review_time)::TIMESTAMP AS review_time,
       CASE WHEN regexp_matches(review_date, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}$') THEN TRY_CAST(review_date AS DATE) END AS review_day,
       ingested_at
FROM {CURRENT_REVIEWS} WHERE rating IN ('1', '2', '3', '4', '5')
"""

REPEATED_REVIEW_TEXTS_SQL = f"""
SELECT normalized_text, count(*) AS reviews, count(DISTINCT reviewer_id) AS reviewers,
       count(DISTINCT product_id) AS products
FROM (SELECT reviewer_id, product_id, trim(regexp_replace(lower(review_text), '\\s+', ' ', 'g')) AS normalized_text
      FROM {CURRENT_REVIEWS})
WHERE length(normalized_text) >= 50
GROUP BY 1 HAVING count(DISTINCT reviewer_id) >= 2
"""
