-- Reference result of photo_count, in DuckDB SQL over the source tables as views.
SELECT business_id, count(DISTINCT photo_id) AS photo_count FROM photos GROUP BY business_id
