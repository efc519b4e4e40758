-- Reference result of rating_history_features, in DuckDB SQL over the source tables as views.
WITH r AS (
  SELECT DISTINCT review_id, user_id, business_id, date, stars FROM reviews WHERE stars BETWEEN 1 AND 5
)
SELECT review_id, user_id, business_id, date, stars,
       count(*) OVER u AS user_reviews, avg(stars) OVER u AS user_mean_stars,
       count(*) OVER b AS business_reviews, avg(stars) OVER b AS business_mean_stars
FROM r
WINDOW u AS (PARTITION BY user_id ORDER BY date RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING),
       b AS (PARTITION BY business_id ORDER BY date RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING)
