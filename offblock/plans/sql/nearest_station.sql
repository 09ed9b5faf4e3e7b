SELECT neighbor_call, station_id, distance_to_neighbor
FROM stations
QUALIFY row_number() OVER (PARTITION BY neighbor_call ORDER BY distance_to_neighbor, station_id) = 1
