-- Reference result of ingest_photos, in DuckDB SQL over the source tables as views.
SELECT * FROM photos QUALIFY row_number() OVER (PARTITION BY photo_id) = 1
