WITH s AS (SELECT unnest(['crispy noodles', 'rude waiter burnt coffee', 'café patio brunch']) AS search),
q AS (SELECT DISTINCT search, unnest(string_split(search, ' ')) AS word FROM s),
r AS (
  SELECT DISTINCT review_id, regexp_extract_all(lower(text), '[\p{L}\p{M}\p{N}]+') AS words FROM reviews),
a AS (SELECT count(*) AS total, avg(len(words)) AS mean FROM r),
o AS (SELECT review_id, len(words) AS size, unnest(words) AS word FROM r),
f AS (SELECT review_id, size, word, count(*) AS f FROM o WHERE word IN (SELECT word FROM q) GROUP BY ALL),
n AS (SELECT word, count(*) AS n FROM f GROUP BY word),
scores AS (
  SELECT search, review_id, sum(ln(1 + (total - n + 0.5) / (n + 0.5)) * 2.2 * f / (f + 0.3 + 0.9 * size / mean)) AS score
  FROM q JOIN f USING (word) JOIN n USING (word) CROSS JOIN a GROUP BY search, review_id)
SELECT search, row_number() OVER (PARTITION BY search ORDER BY round(score, 9) DESC, review_id) AS rank, review_id, score FROM scores
QUALIFY rank <= 10
