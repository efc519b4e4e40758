WITH b AS (
  SELECT business_id AS id, radians(latitude) AS lat, radians(longitude) AS lon
  FROM (SELECT * FROM businesses QUALIFY row_number() OVER (PARTITION BY business_id ORDER BY ingest_seq DESC) = 1)
  WHERE latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180),
p AS (
  SELECT a.id AS business_a, b.id AS business_b,
         2 * 6371 * asin(sqrt(least(1, pow(sin((b.lat - a.lat) / 2), 2) + cos(a.lat) * cos(b.lat) * pow(sin((b.lon - a.lon) / 2), 2)))) AS distance_km
  FROM b AS a JOIN b ON a.id < b.id)
SELECT * FROM p WHERE distance_km <= 1
