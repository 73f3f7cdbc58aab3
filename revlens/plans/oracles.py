"""DuckDB statements of what the jobs return, written independently of them.

Each constant is plain SQL over the delivered tables registered as views under
their own names (reviews, businesses, users, ...). The tests run the Spark job
and the statement on the same folder and compare the rows. Shared fragments
(current reviews, friend edges, scorecard) are composed into the statements.
"""

from __future__ import annotations

# MLlib's default English stop words, which a DuckDB statement cannot ask Spark for.
ENGLISH_STOP_WORDS = tuple("""
i me my myself we our ours ourselves you your yours yourself yourselves he him his himself
she her hers herself it its itself they them their theirs themselves what which who whom
this that these those am is are was were be been being have has had having do does did doing
a an the and but if or because as until while of at by for with about against between into
through during before after above below to from up down in out on off over under again
further then once here there when where why how all any both each few more most other some
such no nor not only own same so than too very s t can will just don should now i'll you'll
he'll she'll we'll they'll i'd you'd he'd she'd we'd they'd i'm you're he's she's it's we're
they're i've we've you've they've isn't aren't wasn't weren't haven't hasn't hadn't don't
doesn't didn't won't wouldn't shan't shouldn't mustn't can't couldn't cannot could here's
how's let's ought that's there's what's when's where's who's why's would
""".split())

_STOP_LIST = "[" + ", ".join("'" + w.replace("'", "''") + "'" for w in ENGLISH_STOP_WORDS) + "]"

# Typed review records.
_TYPED = """
typed AS (
  SELECT *, TRY_CAST(trim(stars) AS DOUBLE) AS star_value,
         TRY_CAST(trim(useful) AS BIGINT) AS useful_n,
         COALESCE(TRY_STRPTIME(date, '%Y-%m-%d %H:%M:%S'), TRY_STRPTIME(date, '%Y-%m-%d')) AS ts
  FROM reviews)"""

# One review per (user_id, business_id): greatest (date, review_id), null dates lowest.
_CURRENT = _TYPED + """,
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY user_id, business_id
                               ORDER BY ts DESC NULLS LAST, review_id DESC) AS pick
  FROM typed WHERE user_id IS NOT NULL AND business_id IS NOT NULL AND text IS NOT NULL),
cur AS (
  SELECT *, CASE WHEN star_value IN (4, 5) THEN 1.0 WHEN star_value IN (1, 2) THEN 0.0 END AS label
  FROM ranked WHERE pick = 1)"""

_SCORECARD = _CURRENT + """,
lab AS (SELECT * FROM cur WHERE label IS NOT NULL),
agg AS (SELECT business_id, CAST(sum(label) AS BIGINT) AS positive_count,
               count(*) AS review_count FROM lab GROUP BY business_id),
rk AS (
  SELECT business_id, label, text,
         1 + (SELECT count(*) FROM lab l2 WHERE l2.business_id = l1.business_id
              AND l2.label = l1.label
              AND (l1.useful_n IS NULL AND l2.useful_n IS NOT NULL OR l2.useful_n > l1.useful_n)) AS r
  FROM lab l1),
tops AS (
  SELECT business_id,
         list_sort(list_distinct(list(text) FILTER (WHERE label = 1.0 AND r <= 5))) AS pos,
         list_sort(list_distinct(list(text) FILTER (WHERE label = 0.0 AND r <= 5))) AS neg
  FROM rk GROUP BY business_id),
card AS (
  SELECT a.business_id, a.positive_count / a.review_count AS score, a.positive_count,
         a.review_count,
         CASE WHEN len(pos) > 0 THEN pos END AS top5positive,
         CASE WHEN len(neg) > 0 THEN neg END AS top5negative
  FROM agg a LEFT JOIN tops t USING (business_id))"""

# Distinct directed edges from the friend lists.
_EDGES = """
edges AS (
  SELECT DISTINCT user_id, friend_id FROM (
    SELECT user_id, replace(unnest(string_split(friends, ',')), ' ', '') AS friend_id
    FROM users WHERE friends IS NOT NULL)
  WHERE friend_id <> '' AND friend_id <> 'None')"""

BUSINESS_SCORECARD_SQL = "WITH " + _SCORECARD + """
SELECT business_id, score, positive_count, review_count, top5positive, top5negative FROM card"""

LOAD_REVIEWS_BATCH_SQL = """
SELECT review_id, user_id, business_id, user_loc, TRY_CAST(trim(stars) AS DOUBLE) AS stars,
       COALESCE(TRY_STRPTIME(date, '%Y-%m-%d %H:%M:%S'), TRY_STRPTIME(date, '%Y-%m-%d')) AS date,
       text, TRY_CAST(trim(useful) AS BIGINT) AS useful, TRY_CAST(trim(funny) AS BIGINT) AS funny,
       TRY_CAST(trim(cool) AS BIGINT) AS cool
FROM reviews"""

UPSERT_REVIEWS_SQL = "WITH " + _CURRENT + """
SELECT review_id, user_id, business_id, user_loc, text AS review, star_value AS stars,
       useful_n AS useful, ts AS date FROM cur"""

MOST_USEFUL_REVIEW_SQL = "WITH " + _CURRENT + """
SELECT business_id, review_id, useful_n AS useful FROM (
  SELECT *, row_number() OVER (PARTITION BY business_id
                               ORDER BY useful_n DESC NULLS LAST, review_id) AS n FROM cur)
WHERE n = 1"""

STAR_HISTOGRAM_SQL = """
SELECT TRY_CAST(trim(stars) AS DOUBLE) AS stars, count(*) AS reviews
FROM reviews GROUP BY 1 ORDER BY 1 NULLS FIRST"""

LABEL_BALANCE_SQL = "WITH " + _CURRENT + """,
c AS (SELECT label, count(*) AS reviews FROM cur GROUP BY label),
t AS (SELECT sum(reviews) AS total, sum(reviews) FILTER (WHERE label IS NOT NULL) AS lab FROM c),
l AS (SELECT * FROM (VALUES (1.0), (0.0), (NULL)) v(label))
SELECT l.label, COALESCE(c.reviews, 0) AS reviews, COALESCE(c.reviews, 0) / t.total AS share,
       CASE WHEN l.label IS NOT NULL THEN COALESCE(c.reviews, 0) / t.lab END AS share_of_labelled
FROM l LEFT JOIN c ON l.label IS NOT DISTINCT FROM c.label CROSS JOIN t"""

USER_REVIEW_SUMMARY_SQL = "WITH " + _CURRENT + """
SELECT user_id, count(*) AS reviews, count(*) FILTER (WHERE label = 1.0) AS positive,
       count(*) FILTER (WHERE label = 0.0) AS negative, avg(star_value) AS mean_stars,
       min(ts) AS first_date, max(ts) AS last_date
FROM cur GROUP BY user_id"""

MONTHLY_BUSINESS_SENTIMENT_SQL = "WITH " + _CURRENT + """
SELECT business_id, CAST(date_trunc('month', ts) AS DATE) AS month, count(*) AS reviews,
       CAST(sum(label) AS BIGINT) AS positive, sum(label) / count(*) AS score
FROM cur WHERE label IS NOT NULL AND ts IS NOT NULL GROUP BY 1, 2"""

_CATEGORIES = """
cats AS (
  SELECT DISTINCT business_id, category FROM (
    SELECT business_id, trim(unnest(string_split(categories, ','))) AS category
    FROM businesses WHERE categories IS NOT NULL)
  WHERE category <> '')"""

CATEGORY_TREND_BY_MONTH_SQL = "WITH " + _CURRENT + "," + _CATEGORIES + """
SELECT category, CAST(date_trunc('month', ts) AS DATE) AS month, count(*) AS reviews,
       CAST(sum(label) AS BIGINT) AS positive, sum(label) / count(*) AS score
FROM cur JOIN cats USING (business_id)
WHERE label IS NOT NULL AND ts IS NOT NULL GROUP BY 1, 2"""

CITY_CATEGORY_SENTIMENT_SQL = "WITH " + _SCORECARD + "," + _CATEGORIES + """
SELECT b.city, c.category, count(*) AS businesses, count(card.score) AS scored,
       avg(card.score) AS mean_score, CAST(COALESCE(sum(card.review_count), 0) AS BIGINT) AS reviews
FROM businesses b JOIN cats c USING (business_id) LEFT JOIN card USING (business_id)
WHERE b.city IS NOT NULL GROUP BY 1, 2"""

DUPLICATE_REVIEW_TEXTS_SQL = "WITH " + _CURRENT + """
SELECT text_key, count(*) AS reviews, count(DISTINCT business_id) AS businesses,
       count(DISTINCT user_id) AS users
FROM (SELECT trim(regexp_replace(lower(text), '\\s+', ' ', 'g')) AS text_key, business_id, user_id
      FROM cur)
WHERE text_key <> '' GROUP BY text_key HAVING count(*) >= 2"""

REVIEW_VALIDATION_REPORT_SQL = """
WITH r AS (
  SELECT *, business_id IN (SELECT business_id FROM businesses) AS known FROM reviews),
copies AS (SELECT user_id, business_id, count(*) AS n FROM reviews GROUP BY ALL),
checks AS (
  SELECT 'null_user_id' AS "check", count(*) FILTER (WHERE user_id IS NULL) AS rows FROM r
  UNION ALL SELECT 'null_business_id', count(*) FILTER (WHERE business_id IS NULL) FROM r
  UNION ALL SELECT 'unknown_business', count(*) FILTER (WHERE business_id IS NOT NULL AND NOT known) FROM r
  UNION ALL SELECT 'null_text', count(*) FILTER (WHERE text IS NULL) FROM r
  UNION ALL SELECT 'blank_text', count(*) FILTER (WHERE text IS NOT NULL AND trim(text) = '') FROM r
  UNION ALL SELECT 'bad_stars', count(*) FILTER (WHERE NOT COALESCE(TRY_CAST(trim(stars) AS DOUBLE) BETWEEN 1 AND 5, false)) FROM r
  UNION ALL SELECT 'bad_date', count(*) FILTER (WHERE COALESCE(TRY_STRPTIME(date, '%Y-%m-%d %H:%M:%S'), TRY_STRPTIME(date, '%Y-%m-%d')) IS NULL) FROM r
  UNION ALL SELECT 'bad_useful', count(*) FILTER (WHERE NOT COALESCE(TRY_CAST(trim(useful) AS BIGINT) >= 0, false)) FROM r
  UNION ALL SELECT 'repeated_row', (SELECT count(*) FROM reviews) - (SELECT count(*) FROM (SELECT DISTINCT * FROM reviews))
  UNION ALL SELECT 'repeated_key', (SELECT count(*) FROM (SELECT DISTINCT * FROM reviews) WHERE user_id IS NOT NULL AND business_id IS NOT NULL)
                                 - (SELECT count(*) FROM (SELECT DISTINCT user_id, business_id FROM reviews) WHERE user_id IS NOT NULL AND business_id IS NOT NULL))
SELECT "check", CAST(rows AS BIGINT) AS rows FROM checks"""

LOAD_BUSINESSES_SQL = """
SELECT business_id, name, address, city, state, postal_code,
       TRY_CAST(trim(stars) AS DOUBLE) AS stars, categories FROM businesses"""

LOAD_USERS_SQL = """
SELECT user_id, name, TRY_CAST(trim(review_count) AS BIGINT) AS review_count,
       TRY_STRPTIME(member_since, '%Y-%m-%d %H:%M:%S') AS member_since, friends,
       TRY_CAST(trim(average_stars) AS DOUBLE) AS average_stars FROM users"""

LOAD_CHECKINS_SQL = "SELECT business_id, date FROM checkins"

MERGE_BUSINESS_UPDATES_SQL = """
WITH v AS (
  SELECT business_id, name, address, city, state, postal_code, stars, categories,
         CAST(NULL AS TIMESTAMP) AS loaded_at FROM businesses
  UNION ALL
  SELECT business_id, name, address, city, state, postal_code, stars, categories, loaded_at
  FROM business_updates)
SELECT business_id, name, address, city, state, postal_code, TRY_CAST(trim(stars) AS DOUBLE) AS stars,
       categories, loaded_at
FROM (SELECT *, row_number() OVER (PARTITION BY business_id ORDER BY loaded_at DESC NULLS LAST) AS n
      FROM v) WHERE n = 1"""

BUSINESS_CHANGE_LOG_SQL = """
WITH v AS (
  SELECT business_id, CAST(NULL AS TIMESTAMP) AS loaded_at, 0 AS base, name, address, city, state,
         postal_code, stars, categories FROM businesses
  UNION ALL
  SELECT DISTINCT ON (business_id, loaded_at) business_id, loaded_at, 1, name, address, city, state,
         postal_code, stars, categories FROM business_updates),
p AS (
  SELECT *, lag(base) OVER w AS p_base, lag(name) OVER w AS p_name, lag(address) OVER w AS p_address,
         lag(city) OVER w AS p_city, lag(state) OVER w AS p_state, lag(postal_code) OVER w AS p_postal_code,
         lag(stars) OVER w AS p_stars, lag(categories) OVER w AS p_categories
  FROM v WINDOW w AS (PARTITION BY business_id ORDER BY base, loaded_at)),
c AS (
  SELECT business_id, loaded_at,
         CASE WHEN p_base IS NULL THEN ['new'] ELSE list_filter([
           CASE WHEN address IS DISTINCT FROM p_address THEN 'address' END,
           CASE WHEN categories IS DISTINCT FROM p_categories THEN 'categories' END,
           CASE WHEN city IS DISTINCT FROM p_city THEN 'city' END,
           CASE WHEN name IS DISTINCT FROM p_name THEN 'name' END,
           CASE WHEN postal_code IS DISTINCT FROM p_postal_code THEN 'postal_code' END,
           CASE WHEN stars IS DISTINCT FROM p_stars THEN 'stars' END,
           CASE WHEN state IS DISTINCT FROM p_state THEN 'state' END], lambda x: x IS NOT NULL) END AS changed
  FROM p WHERE base = 1)
SELECT business_id, loaded_at, changed FROM c WHERE len(changed) > 0"""

CHECKIN_TIMESTAMPS_SQL = """
SELECT business_id, COALESCE((
  SELECT list_sort(list(t)) FROM (
    SELECT TRY_STRPTIME(trim(x), '%Y-%m-%d %H:%M:%S') AS t
    FROM unnest(string_split(date, ',')) u(x)) WHERE t IS NOT NULL), []) AS checkin_times
FROM checkins"""

BUSINESS_CATEGORIES_SQL = "WITH " + _CATEGORIES + " SELECT business_id, category FROM cats"

CHECKIN_COUNTS_SQL = """
SELECT b.business_id, COALESCE((
  SELECT count(*) FROM unnest(string_split(c.date, ',')) u(x) WHERE trim(x) <> ''), 0) AS checkins
FROM businesses b LEFT JOIN checkins c USING (business_id)"""

BUILD_FRIEND_GRAPH_SQL = "WITH " + _EDGES + " SELECT user_id, friend_id FROM edges"

FRIEND_GRAPH_VERTICES_SQL = "WITH " + _EDGES + """,
ids AS (SELECT user_id FROM users UNION SELECT user_id FROM edges UNION SELECT friend_id FROM edges)
SELECT ids.user_id, u.name FROM ids LEFT JOIN users u USING (user_id)"""

FRIENDS_OF_USER_SQL = "WITH " + _EDGES + """
SELECT r.request_id, e.friend_id FROM view_requests r JOIN edges e ON e.user_id = r.user_id"""

FRIEND_REVIEWS_OF_BUSINESS_SQL = "WITH " + _EDGES + "," + _CURRENT + """
SELECT r.request_id, e.friend_id, c.review_id, c.text AS review
FROM view_requests r JOIN edges e ON e.user_id = r.user_id
JOIN cur c ON c.user_id = e.friend_id AND c.business_id = r.business_id"""

BUSINESS_VIEW_SQL = "WITH " + _EDGES + "," + _SCORECARD + """,
fr AS (
  SELECT r.request_id, list_sort(list(c.text)) AS texts
  FROM view_requests r JOIN edges e ON e.user_id = r.user_id
  JOIN cur c ON c.user_id = e.friend_id AND c.business_id = r.business_id GROUP BY r.request_id)
SELECT r.request_id, r.business_id, card.score, card.top5positive, card.top5negative,
       COALESCE(fr.texts, []) AS friend_reviews
FROM view_requests r JOIN card ON card.business_id = r.business_id
LEFT JOIN fr ON fr.request_id = r.request_id"""

FRIEND_OF_FRIEND_REVIEWS_SQL = "WITH " + _EDGES + "," + _CURRENT + """,
reach AS (
  SELECT r.request_id, r.user_id, r.business_id, e1.friend_id AS person, 1 AS hops
  FROM view_requests r JOIN edges e1 ON e1.user_id = r.user_id
  UNION ALL
  SELECT r.request_id, r.user_id, r.business_id, e2.friend_id, 2
  FROM view_requests r JOIN edges e1 ON e1.user_id = r.user_id JOIN edges e2 ON e2.user_id = e1.friend_id),
best AS (
  SELECT request_id, business_id, person, min(hops) AS hops FROM reach
  WHERE person <> user_id GROUP BY ALL)
SELECT b.request_id, b.person AS reviewer_id, CAST(b.hops AS INTEGER) AS hops, c.review_id
FROM best b JOIN cur c ON c.user_id = b.person AND c.business_id = b.business_id"""

FRIENDS_SENTIMENT_SUMMARY_SQL = "WITH " + _EDGES + "," + _CURRENT + """
SELECT r.request_id, count(c.review_id) AS friend_reviews,
       count(c.review_id) FILTER (WHERE c.label = 1.0) AS positive,
       count(c.review_id) FILTER (WHERE c.label = 0.0) AS negative
FROM view_requests r LEFT JOIN edges e ON e.user_id = r.user_id
LEFT JOIN cur c ON c.user_id = e.friend_id AND c.business_id = r.business_id
WHERE r.user_id IS NOT NULL AND r.business_id IS NOT NULL GROUP BY r.request_id"""

FRIEND_DEGREE_SUMMARY_SQL = "WITH " + _EDGES + """
SELECT u.user_id,
  (SELECT count(*) FROM edges e WHERE e.user_id = u.user_id) AS friends,
  (SELECT count(*) FROM edges e WHERE e.user_id = u.user_id
     AND e.friend_id IN (SELECT user_id FROM users)) AS known_friends,
  (SELECT count(*) FROM edges e WHERE e.friend_id = u.user_id) AS followers,
  (SELECT count(*) FROM edges e JOIN edges b ON b.user_id = e.friend_id AND b.friend_id = e.user_id
     WHERE e.user_id = u.user_id) AS mutual
FROM users u"""

_CANDIDATES = """,
sc AS (
  SELECT b.business_id, b.name, b.city, b.categories, COALESCE(avg(c.label), 0.0) AS score
  FROM businesses b LEFT JOIN cur c ON c.business_id = b.business_id GROUP BY ALL),
cand AS (
  SELECT t.request_id, s.business_id, s.name, s.score
  FROM trending_requests t JOIN sc s ON s.city = t.city
  WHERE t.category IS NOT NULL AND t.category <> '' AND s.categories IS NOT NULL
    AND contains(replace(s.categories, '''', ''), replace(t.category, '''', '')))"""

TRENDING_BUSINESSES_SQL = "WITH " + _CURRENT + _CANDIDATES + """
SELECT request_id, CAST(rank AS INTEGER) AS rank, business_id, name, score FROM (
  SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY score DESC, business_id) AS rank
  FROM cand) WHERE rank <= 10"""

TRENDING_BY_NAME_SQL = "WITH " + _CURRENT + _CANDIDATES + """,
one AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY request_id, name
                                              ORDER BY business_id DESC) AS n FROM cand)
  WHERE n = 1)
SELECT request_id, CAST(rank AS INTEGER) AS rank, business_id, name, score FROM (
  SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY score DESC, business_id) AS rank
  FROM one) WHERE rank <= 10"""

TRENDING_BY_CHECKINS_SQL = "WITH " + _CURRENT + _CANDIDATES + """,
top100 AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY request_id
                                              ORDER BY score DESC, business_id) AS n FROM cand)
  WHERE n <= 100),
cc AS (
  SELECT business_id, (SELECT count(*) FROM unnest(string_split(date, ',')) u(x)
                       WHERE trim(x) <> '') AS checkins FROM checkins)
SELECT request_id, CAST(rank AS INTEGER) AS rank, business_id, name, score, checkins FROM (
  SELECT t.request_id, t.business_id, t.name, t.score, COALESCE(cc.checkins, 0) AS checkins,
         row_number() OVER (PARTITION BY t.request_id
                            ORDER BY COALESCE(cc.checkins, 0) DESC, t.score DESC, t.business_id) AS rank
  FROM top100 t LEFT JOIN cc USING (business_id)) WHERE rank <= 10"""

CITY_LEADERBOARD_SQL = "WITH " + _SCORECARD + """
SELECT city, CAST(rank AS INTEGER) AS rank, business_id, name, score, reviews FROM (
  SELECT b.city, b.business_id, b.name, card.score, card.review_count AS reviews,
         row_number() OVER (PARTITION BY b.city ORDER BY card.score DESC, card.review_count DESC,
                            b.business_id) AS rank
  FROM businesses b JOIN card USING (business_id) WHERE b.city IS NOT NULL) WHERE rank <= 10"""

BUSINESS_SENTIMENT_LOOKUP_SQL = "WITH " + _SCORECARD + """
SELECT r.request_id, r.business_id, card.score, card.top5positive, card.top5negative
FROM view_requests r JOIN card ON card.business_id = r.business_id"""

POPULAR_BUSINESS_PAGES_SQL = """
SELECT day, CAST(rank AS INTEGER) AS rank, business_id, requests, users FROM (
  SELECT *, row_number() OVER (PARTITION BY day ORDER BY requests DESC, business_id) AS rank FROM (
    SELECT CAST(requested_at AS DATE) AS day, business_id, count(*) AS requests,
           count(DISTINCT user_id) AS users
    FROM view_requests WHERE business_id IS NOT NULL GROUP BY 1, 2))
WHERE rank <= 5"""

TRAIN_TEST_SPLIT_SQL = "WITH " + _CURRENT + """
SELECT review_id, label,
       CASE WHEN ('0x' || substr(md5('1234' || review_id), 1, 8))::BIGINT % 100 < 70
            THEN 'train' ELSE 'test' END AS split
FROM cur WHERE label IS NOT NULL"""

TRAINING_REVIEW_CAP_SQL = "WITH " + _CURRENT + """
SELECT review_id, business_id, label FROM cur WHERE label IS NOT NULL
ORDER BY review_id LIMIT 10000"""

# Words of each distinct review text: normalised, split on white space, stop words removed.
_WORDS = f"""
docs AS (SELECT DISTINCT ON (review_id) review_id, text FROM reviews WHERE text IS NOT NULL),
w AS (
  SELECT review_id, list_filter(
           regexp_split_to_array(lower(trim(regexp_replace(text, '[,.!?:;]', '', 'g'))), '\\s+'),
           lambda x: x <> '' AND NOT list_contains({_STOP_LIST}, x)) AS words
  FROM docs),
wb AS (
  SELECT review_id, words,
         list_transform(range(1, len(words)), lambda i: words[i] || ' ' || words[i + 1]) AS bigrams
  FROM w)"""

REVIEW_TOKENS_SQL = "WITH " + _WORDS + " SELECT review_id, words AS tokens FROM wb"

REVIEW_BIGRAMS_SQL = "WITH " + _WORDS + " SELECT review_id, bigrams FROM wb"

IDF_WEIGHTS_SQL = "WITH " + _WORDS + """,
t AS (SELECT DISTINCT review_id, unnest(list_concat(words, bigrams)) AS term FROM wb)
SELECT term, count(*) AS df, ln(((SELECT count(*) FROM docs) + 1) / (count(*) + 1)) AS idf
FROM t GROUP BY term"""

BIGRAM_VOCABULARY_SQL = "WITH " + _WORDS + """,
occ AS (SELECT review_id, unnest(list_concat(words, bigrams)) AS term FROM wb),
tc AS (SELECT term, count(*) AS term_count, count(DISTINCT review_id) AS doc_count
       FROM occ GROUP BY term)
SELECT term, term_count, doc_count, CAST(idx AS INTEGER) AS index FROM (
  SELECT *, row_number() OVER (ORDER BY term_count DESC, term) - 1 AS idx FROM tc)
WHERE idx < 262144"""

PUBLISH_REVIEWS_SQL = "SELECT count(*) AS published FROM reviews"

INGEST_DIMENSIONS_SQL = "WITH " + _EDGES + """
SELECT 'businesses' AS "table", (SELECT count(DISTINCT business_id) FROM businesses) AS row_count
UNION ALL SELECT 'users', (SELECT count(DISTINCT user_id) FROM users)
UNION ALL SELECT 'checkins', (SELECT count(DISTINCT business_id) FROM checkins)
UNION ALL SELECT 'friend_edges', (SELECT count(*) FROM edges)
UNION ALL SELECT 'friend_vertices', (SELECT count(*) FROM (
  SELECT user_id FROM users UNION SELECT friend_id FROM edges))"""

CHECKIN_HOUR_PROFILE_SQL = """
SELECT business_id, CAST(dayofweek(t) + 1 AS INTEGER) AS weekday, CAST(hour(t) AS INTEGER) AS hour,
       count(*) AS checkins
FROM (SELECT business_id, TRY_STRPTIME(trim(unnest(string_split(date, ','))), '%Y-%m-%d %H:%M:%S') AS t
      FROM checkins)
WHERE t IS NOT NULL GROUP BY ALL"""

BUSINESS_STAR_GAP_SQL = "WITH " + _CURRENT + """
SELECT b.business_id, TRY_CAST(trim(b.stars) AS DOUBLE) AS listed_stars, count(*) AS rated_reviews,
       avg(c.star_value) AS review_stars, avg(c.star_value) - TRY_CAST(trim(b.stars) AS DOUBLE) AS gap
FROM businesses b JOIN cur c ON c.business_id = b.business_id
WHERE c.star_value IS NOT NULL GROUP BY b.business_id, b.stars"""

BUSINESSES_FRIENDS_LIKE_SQL = "WITH " + _EDGES + "," + _CURRENT + """,
liked AS (
  SELECT e.user_id, c.business_id, count(*) AS friends
  FROM edges e JOIN cur c ON c.user_id = e.friend_id AND c.label = 1.0
  WHERE e.user_id IN (SELECT user_id FROM users) AND c.business_id IN (SELECT business_id FROM businesses)
    AND NOT EXISTS (SELECT 1 FROM cur o WHERE o.user_id = e.user_id AND o.business_id = c.business_id)
  GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY friends DESC, business_id) AS n FROM liked)
SELECT user_id, CAST(n AS INTEGER) AS rank, business_id, name, friends
FROM r JOIN businesses USING (business_id) WHERE n <= 10"""

FRIEND_INFLUENCE_SQL = "WITH " + _EDGES + "," + _CURRENT + """,
dated AS (SELECT * FROM cur WHERE label IS NOT NULL AND ts IS NOT NULL),
follows AS (
  SELECT a.user_id, count(*) AS followed, count(*) FILTER (WHERE a.label = b.label) AS agreed
  FROM dated a JOIN edges e USING (user_id)
  JOIN dated b ON b.user_id = e.friend_id AND b.business_id = a.business_id AND b.ts > a.ts
  GROUP BY a.user_id)
SELECT user_id, COALESCE(followed, 0) AS followed, COALESCE(agreed, 0) AS agreed, agreed / followed AS share
FROM users LEFT JOIN follows USING (user_id)"""

TELLING_TERMS_BY_CATEGORY_SQL = "WITH " + _WORDS + "," + _CURRENT + "," + _CATEGORIES + """,
said AS (SELECT c.business_id, c.label, unnest(list_concat(words, bigrams)) AS term
         FROM cur c JOIN wb USING (review_id) WHERE c.label IS NOT NULL),
totals AS (SELECT category, term, count(*) FILTER (WHERE label = 1.0) AS positive,
                  count(*) FILTER (WHERE label = 0.0) AS negative
           FROM said JOIN cats USING (business_id) GROUP BY category, term),
placed AS (
  SELECT *, (positive + 1) / (negative + 1) AS ratio,
         row_number() OVER (PARTITION BY category ORDER BY ratio DESC, term) AS best,
         row_number() OVER (PARTITION BY category ORDER BY ratio, term) AS worst FROM totals)
SELECT category, 1.0 AS label, CAST(best AS INTEGER) AS rank, term, positive, negative FROM placed WHERE best <= 10
UNION ALL
SELECT category, 0.0, CAST(worst AS INTEGER), term, positive, negative FROM placed WHERE worst <= 10"""

SCAN_BUSINESSES_SQL = "SELECT * FROM businesses"
SCAN_USERS_SQL = "SELECT * FROM users"
SCAN_CHECKINS_SQL = "SELECT * FROM checkins"
SCAN_REVIEWS_SQL = "SELECT * FROM reviews"

FILTER_POLAR_REVIEWS_SQL = "WITH " + _CURRENT + """
SELECT review_id, business_id, star_value AS stars, text FROM cur WHERE star_value IN (1, 2, 4, 5)"""

LABEL_FROM_STARS_SQL = "WITH " + _CURRENT + " SELECT review_id, star_value AS stars, label FROM cur"

FILTER_USERS_SQL = """
SELECT user_id, name, friends FROM users
WHERE user_id IN (SELECT user_id FROM view_requests WHERE user_id IS NOT NULL)"""

FILTER_CITY_SQL = """
SELECT city, categories, business_id, name FROM businesses
WHERE city IN (SELECT city FROM trending_requests WHERE city IS NOT NULL)"""

FILTER_CATEGORY_SQL = "WITH " + _CURRENT + _CANDIDATES + """
SELECT DISTINCT r.city, r.category, cand.business_id, cand.name
FROM cand JOIN trending_requests r USING (request_id)"""

ATTACH_SCORES_SQL = "WITH " + _SCORECARD + """
SELECT COALESCE(b.business_id, 'no value') AS business_id, COALESCE(b.name, 'no value') AS name, b.city,
       COALESCE(b.categories, 'no value') AS categories, COALESCE(card.score, 0.0) AS score
FROM businesses b LEFT JOIN card USING (business_id)"""

ATTACH_CHECKINS_SQL = "WITH " + _CURRENT + _CANDIDATES + """,
top100 AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY request_id
                                              ORDER BY score DESC, business_id) AS rank FROM cand)
  WHERE rank <= 100),
cc AS (
  SELECT business_id, (SELECT count(*) FROM unnest(string_split(date, ',')) u(x)
                       WHERE trim(x) <> '') AS checkins FROM checkins)
SELECT t.business_id, t.request_id, CAST(t.rank AS INTEGER) AS rank, t.name, t.score,
       COALESCE(cc.checkins, 0) AS checkins
FROM top100 t LEFT JOIN cc USING (business_id)"""

COLLECT_REVIEWS_SQL = "WITH " + _SCORECARD + """
SELECT business_id, top5positive, top5negative FROM card"""

BUSINESS_SCORE_SQL = "WITH " + _SCORECARD + """
SELECT business_id, positive_count, review_count, score FROM card"""

_RANKED = """
SELECT business_id, review_id, useful_n AS useful, text, CAST(r AS INTEGER) AS rank FROM (
  SELECT *, rank() OVER (PARTITION BY business_id ORDER BY useful_n DESC NULLS LAST) AS r
  FROM cur WHERE label = {label})
WHERE r <= 5"""

TOP_POSITIVE_REVIEWS_SQL = "WITH " + _CURRENT + _RANKED.format(label="1.0")
TOP_NEGATIVE_REVIEWS_SQL = "WITH " + _CURRENT + _RANKED.format(label="0.0")

NORMALIZE_TEXT_SQL = """
SELECT review_id, lower(trim(regexp_replace(text, '[,.!?:;]', '', 'g'))) AS normalized
FROM (SELECT DISTINCT ON (review_id) review_id, text FROM reviews WHERE text IS NOT NULL)"""

EXPLODE_FRIENDS_SQL = """
SELECT user_id, unnest(string_split(friends, ',')) AS friend FROM users WHERE friends IS NOT NULL"""

CLEAN_FRIEND_IDS_SQL = """
SELECT user_id, replace(unnest(string_split(friends, ',')), ' ', '') AS friend_id
FROM users WHERE friends IS NOT NULL"""

STRIP_APOSTROPHES_SQL = """
SELECT request_id, category, replace(category, chr(39), '') AS match_category FROM trending_requests"""

TOKENIZE_SQL = """
SELECT review_id, list_filter(
         regexp_split_to_array(lower(trim(regexp_replace(text, '[,.!?:;]', '', 'g'))), '\\s+'),
         lambda x: x <> '') AS tokens
FROM (SELECT DISTINCT ON (review_id) review_id, text FROM reviews WHERE text IS NOT NULL)"""

BUSINESS_SENTIMENT_DRIFT_SQL = "WITH " + _CURRENT + """,
q AS (
  SELECT business_id, CAST(date_trunc('quarter', ts) AS DATE) AS quarter, count(*) AS reviews,
         avg(label) AS score
  FROM cur WHERE label IS NOT NULL AND ts IS NOT NULL GROUP BY 1, 2)
SELECT business_id, quarter, reviews, score,
       score - lag(score) OVER (PARTITION BY business_id ORDER BY quarter) AS change
FROM q"""

ORACLE_SQL: dict[str, str] = {
    "business_sentiment_drift": BUSINESS_SENTIMENT_DRIFT_SQL,
    "scan_businesses": SCAN_BUSINESSES_SQL,
    "scan_users": SCAN_USERS_SQL,
    "scan_checkins": SCAN_CHECKINS_SQL,
    "scan_reviews": SCAN_REVIEWS_SQL,
    "filter_polar_reviews": FILTER_POLAR_REVIEWS_SQL,
    "label_from_stars": LABEL_FROM_STARS_SQL,
    "filter_users": FILTER_USERS_SQL,
    "filter_city": FILTER_CITY_SQL,
    "filter_category": FILTER_CATEGORY_SQL,
    "attach_scores": ATTACH_SCORES_SQL,
    "attach_checkins": ATTACH_CHECKINS_SQL,
    "collect_reviews": COLLECT_REVIEWS_SQL,
    "business_score": BUSINESS_SCORE_SQL,
    "top_positive_reviews": TOP_POSITIVE_REVIEWS_SQL,
    "top_negative_reviews": TOP_NEGATIVE_REVIEWS_SQL,
    "normalize_text": NORMALIZE_TEXT_SQL,
    "explode_friends": EXPLODE_FRIENDS_SQL,
    "clean_friend_ids": CLEAN_FRIEND_IDS_SQL,
    "strip_apostrophes": STRIP_APOSTROPHES_SQL,
    "tokenize": TOKENIZE_SQL,
    "checkin_hour_profile": CHECKIN_HOUR_PROFILE_SQL,
    "business_star_gap": BUSINESS_STAR_GAP_SQL,
    "business_scorecard": BUSINESS_SCORECARD_SQL,
    "load_reviews_batch": LOAD_REVIEWS_BATCH_SQL,
    "upsert_reviews": UPSERT_REVIEWS_SQL,
    "most_useful_review": MOST_USEFUL_REVIEW_SQL,
    "star_histogram": STAR_HISTOGRAM_SQL,
    "label_balance": LABEL_BALANCE_SQL,
    "user_review_summary": USER_REVIEW_SUMMARY_SQL,
    "monthly_business_sentiment": MONTHLY_BUSINESS_SENTIMENT_SQL,
    "category_trend_by_month": CATEGORY_TREND_BY_MONTH_SQL,
    "city_category_sentiment": CITY_CATEGORY_SENTIMENT_SQL,
    "duplicate_review_texts": DUPLICATE_REVIEW_TEXTS_SQL,
    "review_validation_report": REVIEW_VALIDATION_REPORT_SQL,
    "load_businesses": LOAD_BUSINESSES_SQL,
    "load_users": LOAD_USERS_SQL,
    "load_checkins": LOAD_CHECKINS_SQL,
    "merge_business_updates": MERGE_BUSINESS_UPDATES_SQL,
    "business_change_log": BUSINESS_CHANGE_LOG_SQL,
    "checkin_timestamps": CHECKIN_TIMESTAMPS_SQL,
    "business_categories": BUSINESS_CATEGORIES_SQL,
    "checkin_counts": CHECKIN_COUNTS_SQL,
    "build_friend_graph": BUILD_FRIEND_GRAPH_SQL,
    "friend_graph_vertices": FRIEND_GRAPH_VERTICES_SQL,
    "friends_of_user": FRIENDS_OF_USER_SQL,
    "friend_reviews_of_business": FRIEND_REVIEWS_OF_BUSINESS_SQL,
    "business_view": BUSINESS_VIEW_SQL,
    "friend_of_friend_reviews": FRIEND_OF_FRIEND_REVIEWS_SQL,
    "friends_sentiment_summary": FRIENDS_SENTIMENT_SUMMARY_SQL,
    "friend_degree_summary": FRIEND_DEGREE_SUMMARY_SQL,
    "trending_businesses": TRENDING_BUSINESSES_SQL,
    "trending_by_name": TRENDING_BY_NAME_SQL,
    "trending_by_checkins": TRENDING_BY_CHECKINS_SQL,
    "city_leaderboard": CITY_LEADERBOARD_SQL,
    "business_sentiment_lookup": BUSINESS_SENTIMENT_LOOKUP_SQL,
    "popular_business_pages": POPULAR_BUSINESS_PAGES_SQL,
    "train_test_split": TRAIN_TEST_SPLIT_SQL,
    "training_review_cap": TRAINING_REVIEW_CAP_SQL,
    "review_tokens": REVIEW_TOKENS_SQL,
    "review_bigrams": REVIEW_BIGRAMS_SQL,
    "idf_weights": IDF_WEIGHTS_SQL,
    "bigram_vocabulary": BIGRAM_VOCABULARY_SQL,
    "publish_reviews": PUBLISH_REVIEWS_SQL,
    "ingest_dimensions": INGEST_DIMENSIONS_SQL,
    "businesses_friends_like": BUSINESSES_FRIENDS_LIKE_SQL,
    "friend_influence": FRIEND_INFLUENCE_SQL,
    "telling_terms_by_category": TELLING_TERMS_BY_CATEGORY_SQL,
}
