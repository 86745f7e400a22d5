"""Reference SQL of the table jobs, for DuckDB over the same Parquet tables.

Each constant states in plain SQL what one job of :mod:`ratingscope.plans.jobs` returns, with the
tables registered as views under their own names.  The tests compare every job with its SQL.
Shared definitions (clean ratings, the typed catalog, ...) are common table expressions written
once below and reused.
"""

# Clean ratings: rows with all four fields present, typed.
CLEAN = """clean AS (
  SELECT CAST(user_id AS INTEGER) AS "user", CAST(item_id AS INTEGER) AS item,
         CAST(rating AS FLOAT) AS rating, CAST(rated_on AS DATE) AS date
  FROM rating_rows
  WHERE user_id IS NOT NULL AND rating IS NOT NULL AND rated_on IS NOT NULL
    AND item_id IS NOT NULL)"""

# Typed catalog with labels.
CATALOG = """catalog AS (
  SELECT CAST(item_id AS INTEGER) AS item,
         CASE WHEN regexp_full_match(year, '[0-9]{4}') THEN CAST(year AS INTEGER) END AS year,
         title,
         CASE WHEN regexp_full_match(year, '[0-9]{4}')
              THEN title || ' - ' || CAST(CAST(year AS INTEGER) AS VARCHAR) ELSE title END AS label
  FROM film_titles)"""

# Selectable catalog: items with a clean rating.
RATED = """rated AS (SELECT * FROM catalog WHERE item IN (SELECT item FROM clean))"""

# Posted rating text as a number rounded half-even to one decimal.
def _star_value(col: str) -> str:
    return (f"CASE WHEN regexp_full_match(trim({col}), '[+-]?[0-9]+(\\.[0-9]+)?') "
            f"THEN CAST(round_even(TRY_CAST(trim({col}) AS DECIMAL(38,18)), 1) AS DOUBLE) END")


# Training rows of new users from the submissions.
INTAKE = f"""labels AS (SELECT label, min(item) AS item FROM rated GROUP BY label),
acc AS (
  SELECT f.session_id, f.seq, f.label, {_star_value('f.rating')} AS value, f.submitted_at, l.item
  FROM rating_forms f JOIN labels l ON f.label = l.label),
win AS (
  SELECT *, row_number() OVER (PARTITION BY session_id, label ORDER BY seq DESC) AS rn
  FROM acc WHERE value IS NOT NULL),
kept AS (SELECT session_id AS session, item, value, submitted_at FROM win WHERE rn = 1),
ids AS (
  SELECT session,
         CAST((SELECT coalesce(max("user"), 0) FROM clean) + row_number() OVER (ORDER BY session)
              AS INTEGER) AS "user"
  FROM (SELECT DISTINCT session FROM kept)),
intake AS (
  SELECT k.session, i."user", CAST(k.item AS INTEGER) AS item, CAST(k.value AS FLOAT) AS rating,
         CAST(k.submitted_at AS DATE) AS date
  FROM kept k JOIN ids i USING (session))"""

# The time split with default bounds: the last quarter of the span is held out.
SPLIT = """bounds AS (
  SELECT max(date) - CAST(floor(0.25 * (max(date) - (min(date) - 1))) AS INTEGER) AS boundary
  FROM clean),
split AS (
  SELECT "user", item, rating, date,
         CASE WHEN date <= (SELECT boundary FROM bounds) THEN 'train' ELSE 'test' END AS side
  FROM clean),
train AS (SELECT "user", item, rating, date FROM split WHERE side = 'train'),
test AS (SELECT "user", item, rating, date FROM split WHERE side = 'test')"""

PROFILE = """profile AS (
  SELECT "user", count(*) FILTER (WHERE side = 'test') AS n_test_rows,
         count(*) FILTER (WHERE side = 'train') AS n_train_rows,
         count(*) FILTER (WHERE side = 'train') = 0 AS cold
  FROM split GROUP BY "user" HAVING count(*) FILTER (WHERE side = 'test') > 0)"""

POPULAR = """popularity AS (SELECT item, count(*) AS n_ratings FROM train GROUP BY item),
popular AS (
  SELECT CAST(row_number() OVER (ORDER BY n_ratings DESC, item) AS INTEGER) AS rank, item, n_ratings
  FROM popularity ORDER BY n_ratings DESC, item LIMIT 100),
pop_judged AS (
  SELECT t."user", t.item, CAST(t.rating AS FLOAT) AS rating, p.rank, t.rating > 2 AS good
  FROM test t JOIN popular p ON t.item = p.item),
pop_scores AS (
  SELECT "user", count(*) AS n_matched, count(*) FILTER (WHERE good) AS n_good,
         100.0 * count(*) FILTER (WHERE good) / count(*) AS good_pct
  FROM pop_judged GROUP BY "user")"""

# Dump lines classified: the nearest header at or above each line, and the line's kind.
DUMP_KINDS = """l AS (
  SELECT file_name, line_no, line,
         CASE WHEN right(line, 1) = chr(13) THEN left(line, length(line) - 1) ELSE line END AS text
  FROM dump_lines),
h AS (
  SELECT *, CASE WHEN strpos(text, ':') > 0 THEN split_part(text, ':', 1) END AS own FROM l),
f AS (
  SELECT *,
         last_value(CASE WHEN own IS NOT NULL THEN {'p': line_no, 'h': own} END IGNORE NULLS)
           OVER (PARTITION BY file_name ORDER BY line_no
                 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS eff
  FROM h),
k AS (
  SELECT file_name, line_no, text, eff.p AS block,
         CASE WHEN regexp_full_match(eff.h, '[0-9]+') THEN CAST(eff.h AS INTEGER) END AS item,
         CASE
           WHEN text = '' THEN 'empty'
           WHEN own IS NOT NULL AND regexp_full_match(own, '[0-9]+') THEN 'header'
           WHEN own IS NOT NULL THEN 'bad_header'
           WHEN eff.h IS NULL THEN 'before_header'
           WHEN NOT regexp_full_match(eff.h, '[0-9]+') THEN 'under_bad_header'
           WHEN regexp_full_match(text, '([0-9]+),([0-9]+),([0-9]{4}-[0-9]{2}-[0-9]{2})')
                AND TRY_CAST(split_part(text, ',', 3) AS DATE) IS NOT NULL THEN 'rating'
           ELSE 'malformed'
         END AS kind,
         TRY_CAST(split_part(text, ',', 3) AS DATE) AS date
  FROM f)"""


LOAD_RATING_TABLE_SQL = f"WITH {CLEAN} SELECT * FROM clean"

RATINGS_AFTER_CUTOFF_SQL = f"WITH {CLEAN} SELECT * FROM clean WHERE date > DATE '2005-06-30'"

DISTINCT_RATED_ITEMS_SQL = f"WITH {CLEAN} SELECT DISTINCT item FROM clean"

REPEATED_USER_ITEM_PAIRS_SQL = f"""WITH {CLEAN}
SELECT "user", item, count(*) AS n_rows, count(DISTINCT rating) AS n_distinct_ratings,
       min(date) AS first_date, max(date) AS last_date
FROM clean GROUP BY "user", item HAVING count(*) >= 2"""

WRITE_RATING_TABLE_SQL = f"""WITH {CLEAN}
SELECT "user", item, rating, date, CAST(date_trunc('month', date) AS DATE) AS month FROM clean"""

DATASET_COUNTS_SQL = f"""WITH {CLEAN}, {CATALOG}, {RATED}
SELECT count(*) AS n_ratings, count(DISTINCT "user") AS n_users, count(DISTINCT item) AS n_items,
       (SELECT count(*) FROM rated) AS n_catalog_entries,
       (SELECT count(DISTINCT label) FROM rated) AS n_labels,
       min(date) AS first_date, max(date) AS last_date
FROM clean"""

RATED_TITLES_SQL = f"WITH {CLEAN}, {CATALOG}, {RATED} SELECT item, year, title, label FROM rated"

TITLE_LISTING_SQL = f"""WITH {CLEAN}, {CATALOG}, {RATED}
SELECT CAST(row_number() OVER (ORDER BY year DESC NULLS FIRST, title, item) AS INTEGER) AS position,
       item, label
FROM rated"""

SEARCH_TITLES_SQL = f"""WITH {CLEAN}, {CATALOG}, {RATED},
listing AS (
  SELECT row_number() OVER (ORDER BY year DESC NULLS FIRST, title, item) AS position, label
  FROM rated),
labels AS (SELECT label, CAST(min(position) AS INTEGER) AS position FROM listing GROUP BY label)
SELECT s.search_id, l.label, l.position
FROM title_searches s JOIN labels l
  ON length(s.term) >= 2 AND contains(lower(l.label), lower(s.term))"""

VALIDATE_SUBMISSIONS_SQL = f"""WITH {CLEAN}, {CATALOG}, {RATED},
subs AS (SELECT DISTINCT session_id, seq, label FROM rating_forms),
known AS (SELECT DISTINCT label FROM rated)
SELECT session_id, seq, label,
       coalesce(label <> '' AND label IN (SELECT label FROM known), false) AS accepted,
       CASE WHEN label IS NULL OR label = '' THEN 'missing'
            WHEN label IN (SELECT label FROM known) THEN 'ok' ELSE 'unknown' END AS reason
FROM subs"""

RESOLVE_LABELS_SQL = f"""WITH {CLEAN}, {CATALOG}, {RATED}
SELECT label, min(item) AS item, count(*) AS n_items FROM rated GROUP BY label"""

SHARED_LABELS_SQL = f"""WITH {CATALOG}
SELECT label, count(*) AS n_items, list_sort(list(item)) AS items
FROM catalog GROUP BY label HAVING count(*) >= 2"""

BUILD_SEARCH_LINKS_SQL = f"""WITH {CATALOG}
SELECT label,
       'https://www.google.com/search?q=' || array_to_string(list_transform(
         string_split(replace(label, '- ', ''), ''),
         lambda c: CASE WHEN regexp_full_match(c, '[A-Za-z0-9.*_-]') THEN c
                        WHEN c = ' ' THEN '+'
                        ELSE regexp_replace(hex(encode(c)), '(..)', '%\\1', 'g') END), '')
         AS search_url
FROM (SELECT DISTINCT label FROM catalog)"""

UNCACHED_LABELS_SQL = f"""WITH {CLEAN}, {CATALOG}, {RATED},
missing AS (SELECT item, label FROM rated WHERE label NOT IN (SELECT label FROM title_details)),
per_item AS (SELECT item, count(*) AS n FROM clean GROUP BY item)
SELECT m.label, count(*) AS n_items, CAST(coalesce(sum(p.n), 0) AS BIGINT) AS n_ratings
FROM missing m LEFT JOIN per_item p ON m.item = p.item GROUP BY m.label"""

READ_TITLE_DETAILS_SQL = """WITH r AS (
  SELECT *, row_number() OVER (PARTITION BY label ORDER BY entry_no) AS rn FROM title_details)
SELECT label, coalesce(tagline, '') AS tagline, coalesce(overview, '') AS overview,
       coalesce(poster_url, '') AS poster_url, coalesce(page_url, '') AS page_url,
       (coalesce(tagline, '') <> '' OR coalesce(overview, '') <> ''
        OR coalesce(poster_url, '') <> '') AS has_details
FROM r WHERE rn = 1"""

MATCH_PROVIDER_SQL = f"""WITH {CATALOG},
keys AS (
  SELECT label, title, year FROM (
    SELECT *, row_number() OVER (PARTITION BY label ORDER BY item) AS rn FROM catalog)
  WHERE rn = 1),
cand AS (
  SELECT k.label, h.provider_id,
         row_number() OVER (PARTITION BY k.label ORDER BY h.search_rank, h.provider_id) AS rn
  FROM keys k JOIN provider_hits h ON lower(trim(h.title)) = lower(trim(k.title))
  WHERE k.year IS NULL OR starts_with(h.release_date, lpad(CAST(k.year AS VARCHAR), 4, '0')))
SELECT k.label, c.provider_id
FROM keys k LEFT JOIN (SELECT * FROM cand WHERE rn = 1) c ON k.label = c.label"""

PARSE_FORM_LABELS_SQL = """SELECT label,
       CASE WHEN regexp_full_match(label, '(?s)(.*) - ([0-9]{4})')
            THEN regexp_extract(label, '(?s)^(.*) - ([0-9]{4})$', 1) ELSE label END AS title,
       CASE WHEN regexp_full_match(label, '(?s)(.*) - ([0-9]{4})')
            THEN CAST(regexp_extract(label, '(?s)^(.*) - ([0-9]{4})$', 2) AS INTEGER) END AS year
FROM (SELECT DISTINCT label FROM rating_forms WHERE label IS NOT NULL)"""

COERCE_FORM_RATINGS_SQL = f"""SELECT rating_text, value, CAST(trunc(value) AS INTEGER) AS stars
FROM (SELECT rating AS rating_text, {_star_value('rating')} AS value
      FROM (SELECT DISTINCT rating FROM rating_forms WHERE rating IS NOT NULL))"""

LATEST_FORM_RATINGS_SQL = f"""WITH f AS (SELECT DISTINCT * FROM rating_forms WHERE label IS NOT NULL),
r AS (
  SELECT *, row_number() OVER (PARTITION BY session_id, label ORDER BY seq DESC) AS rn,
         count(*) OVER (PARTITION BY session_id, label) AS n
  FROM f)
SELECT session_id, label, seq, rating AS rating_text, {_star_value('rating')} AS value,
       submitted_at, n AS n_submissions
FROM r WHERE rn = 1"""

INTAKE_SUBMISSIONS_SQL = f"WITH {CLEAN}, {CATALOG}, {RATED}, {INTAKE} SELECT * FROM intake"

ALLOCATE_USER_IDS_SQL = f"""WITH {CLEAN}, {CATALOG}, {RATED}, {INTAKE}
SELECT DISTINCT session, "user" FROM intake"""

TEMPORAL_SPLIT_SQL = f"WITH {CLEAN}, {SPLIT} SELECT * FROM split"

SPLIT_SIZES_SQL = f"""WITH {CLEAN}, {SPLIT}, {PROFILE}
SELECT side, (SELECT boundary FROM bounds) AS boundary, count(*) AS n_rows,
       count(DISTINCT "user") AS n_users, count(DISTINCT item) AS n_items,
       min(date) AS first_date, max(date) AS last_date,
       CASE WHEN side = 'test' THEN (SELECT count(*) FROM profile WHERE cold) ELSE 0 END
         AS n_new_test_users
FROM split GROUP BY side"""

TEST_USER_PROFILE_SQL = f"WITH {CLEAN}, {SPLIT}, {PROFILE} SELECT * FROM profile"

TRAINING_SET_SQL = f"""WITH {CLEAN}, {CATALOG}, {RATED}, {INTAKE}, {SPLIT}
SELECT * FROM train UNION ALL SELECT "user", item, rating, date FROM intake"""

ITEM_POPULARITY_SQL = f"""WITH {CLEAN}, {SPLIT}
SELECT item, count(*) AS n_ratings FROM train GROUP BY item"""

MOST_POPULAR_ITEMS_SQL = f"WITH {CLEAN}, {SPLIT}, {POPULAR} SELECT * FROM popular"

LEAST_POPULAR_ITEMS_SQL = f"""WITH {CLEAN}, {SPLIT},
popularity AS (SELECT item, count(*) AS n_ratings FROM train GROUP BY item),
ranked AS (
  SELECT CAST(row_number() OVER (ORDER BY n_ratings, item) AS INTEGER) AS rank, item, n_ratings
  FROM popularity)
SELECT * FROM ranked
WHERE rank <= (SELECT floor(0.1 * count(*)) FROM popularity)"""

JOIN_TEST_POPULAR_SQL = f"WITH {CLEAN}, {SPLIT}, {POPULAR} SELECT * FROM pop_judged"

POPULARITY_BASELINE_SCORES_SQL = f"WITH {CLEAN}, {SPLIT}, {POPULAR} SELECT * FROM pop_scores"

POPULARITY_SUMMARY_SQL = f"""WITH {CLEAN}, {SPLIT}, {PROFILE}, {POPULAR}
SELECT count(*) AS n_users, CAST(coalesce(sum(n_matched), 0) AS BIGINT) AS n_rows,
       avg(good_pct) AS mean_pct, (SELECT count(*) FROM profile) AS n_test_users,
       (SELECT count(*) FROM profile) - count(*) AS n_unmatched_users
FROM pop_scores"""

FLATTEN_RATING_BLOCKS_SQL = f"""WITH {DUMP_KINDS}
SELECT file_name, line_no, item, text AS line FROM k WHERE kind IN ('rating', 'malformed')"""

REJECTED_DUMP_LINES_SQL = f"""WITH {DUMP_KINDS}
SELECT file_name, line_no, kind AS reason, text AS line FROM k
WHERE kind NOT IN ('rating', 'header')"""

DUMP_FILE_COUNTS_SQL = f"""WITH {DUMP_KINDS},
filled AS (
  SELECT file_name, count(DISTINCT block) AS n FROM k
  WHERE kind IN ('rating', 'malformed') GROUP BY file_name)
SELECT k.file_name, count(*) AS n_lines, count(*) FILTER (WHERE kind = 'header') AS n_blocks,
       count(*) FILTER (WHERE kind = 'header') - coalesce(any_value(filled.n), 0) AS n_empty_blocks,
       count(*) FILTER (WHERE kind = 'rating') AS n_valid,
       count(*) FILTER (WHERE kind = 'rating' AND date > DATE '2005-06-30') AS n_kept,
       count(*) FILTER (WHERE kind NOT IN ('rating', 'header')) AS n_rejected
FROM k LEFT JOIN filled ON k.file_name = filled.file_name
GROUP BY k.file_name"""

REJECTED_SUBMISSIONS_SQL = f"""WITH {CLEAN}, {CATALOG}, {RATED},
subs AS (SELECT DISTINCT session_id, seq, label, rating FROM rating_forms),
known AS (SELECT DISTINCT label FROM rated),
checked AS (
  SELECT *, coalesce(label <> '' AND label IN (SELECT label FROM known), false) AS accepted,
         {_star_value('rating')} AS value
  FROM subs)
SELECT session_id, seq, label, rating AS rating_text,
       CASE WHEN label IS NULL OR label = '' THEN 'missing'
            WHEN NOT accepted THEN 'unknown' ELSE 'not_a_number' END AS reason
FROM checked WHERE NOT accepted OR value IS NULL"""

ITEM_RATING_STATS_SQL = f"""WITH {CLEAN}
SELECT item, count(*) AS n_ratings, count(DISTINCT "user") AS n_users,
       avg(rating) AS mean_rating,
       CAST(count(*) FILTER (WHERE rating > 2) AS DOUBLE) / count(*) AS liked_share
FROM clean GROUP BY item"""

USER_ACTIVITY_PROFILE_SQL = f"""WITH {CLEAN}
SELECT "user", count(*) AS n_ratings, count(DISTINCT item) AS n_items,
       min(date) AS first_date, max(date) AS last_date
FROM clean GROUP BY "user"
"""

SEARCH_TERM_HITS_SQL = f"""WITH {CLEAN}, {CATALOG}, {RATED},
labels AS (SELECT DISTINCT label FROM rated),
terms AS (
  SELECT lower(term) AS term, count(*) AS n_searches, max(length(term)) AS len
  FROM title_searches GROUP BY lower(term))
SELECT t.term, t.n_searches, count(l.label) AS n_labels
FROM terms t LEFT JOIN labels l ON t.len >= 2 AND contains(lower(l.label), t.term)
GROUP BY t.term, t.n_searches"""

SIMILAR_TITLES_SQL = f"""WITH {CLEAN}, {CATALOG},
likes AS (SELECT DISTINCT "user", item FROM clean WHERE rating > 2 AND item IN (SELECT item FROM catalog)),
totals AS (SELECT item, count(*) AS n FROM likes GROUP BY item),
pairs AS (
  SELECT a.item, b.item AS other_item, count(*) AS n_both
  FROM likes a JOIN likes b ON a."user" = b."user" AND a.item <> b.item GROUP BY a.item, b.item),
ranked AS (
  SELECT p.item, other_item, n_both, n_both / (x.n + y.n - n_both) AS similarity,
         row_number() OVER (PARTITION BY p.item ORDER BY n_both / (x.n + y.n - n_both) DESC, other_item) AS rank
  FROM pairs p JOIN totals x ON x.item = p.item JOIN totals y ON y.item = p.other_item)
SELECT r.item, CAST(rank AS INTEGER) AS rank, other_item, c.label AS other_label, n_both, similarity
FROM ranked r JOIN catalog c ON c.item = r.other_item WHERE rank <= 10"""

BACKTEST_POPULARITY_MONTHLY_SQL = f"""WITH {DUMP_KINDS},
r AS (
  SELECT CAST(split_part(text, ',', 1) AS INTEGER) AS "user", item,
         CAST(split_part(text, ',', 2) AS FLOAT) AS rating, date, CAST(date_trunc('month', date) AS DATE) AS month
  FROM k WHERE kind = 'rating'),
months AS (SELECT DISTINCT month FROM r WHERE month > (SELECT min(month) FROM r)),
listed AS (
  SELECT month, item FROM (
    SELECT m.month, r.item, row_number() OVER (PARTITION BY m.month ORDER BY count(*) DESC, r.item) AS place
    FROM months m JOIN r ON r.date < m.month GROUP BY m.month, r.item)
  WHERE place <= 100),
users AS (
  SELECT r.month, r."user", count(*) AS n, count(l.item) AS matched,
         count(l.item) FILTER (WHERE r.rating > 2) AS good
  FROM r JOIN months m ON m.month = r.month LEFT JOIN listed l ON l.month = r.month AND l.item = r.item
  GROUP BY r.month, r."user")
SELECT month, CAST(sum(n) AS BIGINT) AS n_ratings, count(*) AS n_users, CAST(sum(matched) AS BIGINT) AS n_matched,
       count(*) FILTER (WHERE matched > 0) AS n_scored_users,
       avg(100.0 * good / matched) FILTER (WHERE matched > 0) AS mean_pct
FROM users GROUP BY month"""

# Job name -> reference SQL, for the jobs whose result SQL can state.
BY_JOB = {
    "load_rating_table": LOAD_RATING_TABLE_SQL,
    "ratings_after_cutoff": RATINGS_AFTER_CUTOFF_SQL,
    "distinct_rated_items": DISTINCT_RATED_ITEMS_SQL,
    "repeated_user_item_pairs": REPEATED_USER_ITEM_PAIRS_SQL,
    "write_rating_table": WRITE_RATING_TABLE_SQL,
    "dataset_counts": DATASET_COUNTS_SQL,
    "rated_titles": RATED_TITLES_SQL,
    "title_listing": TITLE_LISTING_SQL,
    "search_titles": SEARCH_TITLES_SQL,
    "validate_submissions": VALIDATE_SUBMISSIONS_SQL,
    "resolve_labels": RESOLVE_LABELS_SQL,
    "shared_labels": SHARED_LABELS_SQL,
    "build_search_links": BUILD_SEARCH_LINKS_SQL,
    "uncached_labels": UNCACHED_LABELS_SQL,
    "read_title_details": READ_TITLE_DETAILS_SQL,
    "match_provider": MATCH_PROVIDER_SQL,
    "parse_form_labels": PARSE_FORM_LABELS_SQL,
    "coerce_form_ratings": COERCE_FORM_RATINGS_SQL,
    "latest_form_ratings": LATEST_FORM_RATINGS_SQL,
    "intake_submissions": INTAKE_SUBMISSIONS_SQL,
    "allocate_user_ids": ALLOCATE_USER_IDS_SQL,
    "temporal_split": TEMPORAL_SPLIT_SQL,
    "split_sizes": SPLIT_SIZES_SQL,
    "test_user_profile": TEST_USER_PROFILE_SQL,
    "training_set": TRAINING_SET_SQL,
    "item_popularity": ITEM_POPULARITY_SQL,
    "most_popular_items": MOST_POPULAR_ITEMS_SQL,
    "least_popular_items": LEAST_POPULAR_ITEMS_SQL,
    "join_test_popular": JOIN_TEST_POPULAR_SQL,
    "popularity_baseline_scores": POPULARITY_BASELINE_SCORES_SQL,
    "popularity_summary": POPULARITY_SUMMARY_SQL,
    "flatten_rating_blocks": FLATTEN_RATING_BLOCKS_SQL,
    "rejected_dump_lines": REJECTED_DUMP_LINES_SQL,
    "dump_file_counts": DUMP_FILE_COUNTS_SQL,
    "rejected_submissions": REJECTED_SUBMISSIONS_SQL,
    "item_rating_stats": ITEM_RATING_STATS_SQL,
    "user_activity_profile": USER_ACTIVITY_PROFILE_SQL,
    "search_term_hits": SEARCH_TERM_HITS_SQL,
    "similar_titles": SIMILAR_TITLES_SQL,
    "backtest_popularity_monthly": BACKTEST_POPULARITY_MONTHLY_SQL,
}
