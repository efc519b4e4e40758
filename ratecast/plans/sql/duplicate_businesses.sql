WITH RECURSIVE l AS (
  SELECT listing_id AS id, lower(name) AS name, radians(latitude) AS lat, radians(longitude) AS lon
  FROM listings WHERE name <> '' AND latitude IS NOT NULL AND longitude IS NOT NULL),
m AS (
  SELECT a.id AS a, b.id AS b FROM l AS a JOIN l AS b ON a.id <> b.id AND abs(a.lat - b.lat) < 0.001
  WHERE 2 * 6371 * asin(sqrt(least(1, pow(sin((b.lat - a.lat) / 2), 2) + cos(a.lat) * cos(b.lat) * pow(sin((b.lon - a.lon) / 2), 2)))) <= 0.1
    AND 5 * levenshtein(a.name, b.name) <= greatest(length(a.name), length(b.name))),
reached AS (SELECT listing_id AS id, listing_id AS other FROM listings UNION SELECT r.id, m.b FROM reached r JOIN m ON r.other = m.a),
k AS (SELECT id AS listing_id, min(other) AS business_key FROM reached GROUP BY id)
SELECT listing_id, business_key, count(*) OVER (PARTITION BY business_key) AS n_listings FROM k
