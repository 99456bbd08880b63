SELECT event_id, ad_id, min(id_grid) AS id_grid, arg_min(longitude, c.id_grid) AS longitude,
       arg_min(latitude, c.id_grid) AS latitude
FROM ad_events
LEFT JOIN grid_cells c
    ON west <= exact_longitude AND exact_longitude < east AND south <= exact_latitude AND exact_latitude < north
WHERE event_type IN ('publish', 'edit')
GROUP BY event_id, ad_id
