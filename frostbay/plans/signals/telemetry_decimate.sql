SELECT plant_id, fruit_type, datetime,
    row_number() OVER (PARTITION BY plant_id, fruit_type ORDER BY datetime) - 1 AS sample_index,
    * EXCLUDE (plant_id, fruit_type, datetime)
FROM ${instants}
QUALIFY sample_index % 10 = 0
