-- Reference result of attribute_flags, in DuckDB SQL over the source tables as views.
WITH latest_businesses AS (SELECT * FROM businesses QUALIFY row_number() OVER (PARTITION BY business_id ORDER BY ingest_seq DESC) = 1)
SELECT business_id, CASE WHEN coalesce(map_contains(attributes, 'Caters'), false) THEN CASE WHEN attributes['Caters'] = 'True' THEN 1.0 ELSE 0.0 END ELSE 0.5 END::DOUBLE AS Caters, CASE WHEN coalesce(map_contains(attributes, 'HasTV'), false) THEN CASE WHEN attributes['HasTV'] = 'True' THEN 1.0 ELSE 0.0 END ELSE 0.5 END::DOUBLE AS HasTV, CASE WHEN coalesce(map_contains(attributes, 'DogsAllowed'), false) THEN CASE WHEN attributes['DogsAllowed'] = 'True' THEN 1.0 ELSE 0.0 END ELSE 0.5 END::DOUBLE AS DogsAllowed, CASE WHEN coalesce(map_contains(attributes, 'GoodForKids'), false) THEN CASE WHEN attributes['GoodForKids'] = 'True' THEN 1.0 ELSE 0.0 END ELSE 0.5 END::DOUBLE AS GoodForKids, CASE WHEN coalesce(map_contains(attributes, 'RestaurantsDelivery'), false) THEN CASE WHEN attributes['RestaurantsDelivery'] = 'True' THEN 1.0 ELSE 0.0 END ELSE 0.5 END::DOUBLE AS RestaurantsDelivery, CASE WHEN coalesce(map_contains(attributes, 'BikeParking'), false) THEN CASE WHEN attributes['BikeParking'] = 'True' THEN 1.0 ELSE 0.0 END ELSE 0.5 END::DOUBLE AS BikeParking, CASE WHEN coalesce(map_contains(attributes, 'OutdoorSeating'), false) THEN CASE WHEN attributes['OutdoorSeating'] = 'True' THEN 1.0 ELSE 0.0 END ELSE 0.5 END::DOUBLE AS OutdoorSeating, CASE WHEN coalesce(map_contains(attributes, 'BusinessAcceptsCreditCards'), false) THEN CASE WHEN attributes['BusinessAcceptsCreditCards'] = 'True' THEN 1.0 ELSE 0.0 END ELSE 0.5 END::DOUBLE AS BusinessAcceptsCreditCards, CASE WHEN coalesce(map_contains(attributes, 'RestaurantsGoodForGroups'), false) THEN CASE WHEN attributes['RestaurantsGoodForGroups'] = 'True' THEN 1.0 ELSE 0.0 END ELSE 0.5 END::DOUBLE AS RestaurantsGoodForGroups, CASE WHEN coalesce(map_contains(attributes, 'RestaurantsReservations'), false) THEN CASE WHEN attributes['RestaurantsReservations'] = 'True' THEN 1.0 ELSE 0.0 END ELSE 0.5 END::DOUBLE AS RestaurantsReservations, CASE WHEN coalesce(map_contains(attributes, 'RestaurantsTakeOut'), false) THEN CASE WHEN attributes['RestaurantsTakeOut'] = 'True' THEN 1.0 ELSE 0.0 END ELSE 0.5 END::DOUBLE AS RestaurantsTakeOut FROM latest_businesses
