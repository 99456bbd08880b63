-- uses: parsed(raw_ads)
SELECT date_trunc('month', listed)::DATE AS listing_month, count(*) AS n_rows,
       count(*) FILTER (cocheras < 0 OR banos < 0) AS n_negative,
       count(*) FILTER (stotalm2 = 0 OR sconstrm2 = 0) AS n_zero_surface,
       count(*) FILTER (ambientes = 0) AS n_zero_rooms,
       count(*) FILTER (dormitorios > ambientes AND ambientes <> 0) AS n_room_conflict,
       count(*) FILTER (sconstrm2 > stotalm2 AND sconstrm2 <> 0 AND stotalm2 <> 0) AS n_surface_conflict
FROM raw_ads JOIN parsed(raw_ads) USING (row_id)
GROUP BY listing_month
