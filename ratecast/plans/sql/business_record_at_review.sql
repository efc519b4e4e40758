WITH r AS (SELECT DISTINCT review_id, business_id, date FROM reviews),
v AS (SELECT * FROM business_history QUALIFY row_number() OVER (PARTITION BY business_id, valid_from ORDER BY version_id DESC) = 1)
SELECT r.review_id, r.business_id, r.date, v.version_id, v.valid_from, v.stars AS business_stars, v.review_count AS business_reviews, v.is_open
FROM r ASOF LEFT JOIN v ON r.business_id = v.business_id AND r.date >= v.valid_from
