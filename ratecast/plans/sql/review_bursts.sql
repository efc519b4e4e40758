WITH r AS (SELECT DISTINCT review_id, business_id, date, stars FROM reviews),
u AS (SELECT business_id, count(*) - 1 AS gaps, epoch_us(max(date)) - epoch_us(min(date)) AS span FROM r GROUP BY business_id HAVING count(*) > 1),
g AS (
  SELECT r.*, coalesce((epoch_us(date) - lag(epoch_us(date)) OVER w)::HUGEINT * 10 * gaps > span, true)::INT AS starts
  FROM r JOIN u USING (business_id) WINDOW w AS (PARTITION BY business_id ORDER BY date, review_id)),
s AS (SELECT *, sum(starts) OVER (PARTITION BY business_id ORDER BY date, review_id) AS spell FROM g)
SELECT business_id, min(date) AS burst_start, max(date) AS burst_end, count(*) AS n_reviews, avg(stars) AS mean_stars
FROM s GROUP BY business_id, spell HAVING count(*) >= 4
