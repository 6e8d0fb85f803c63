-- needs: lowest_zone_routes
SELECT DISTINCT route_date AS batch_date, zipcode, min_zone, num_lz_fc FROM lowest_zone_routes
