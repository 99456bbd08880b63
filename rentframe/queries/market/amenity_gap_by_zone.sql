-- uses: priced_ads
SELECT zone_name, column_name, count(*) FILTER (answer) AS n_true, count(*) FILTER (NOT answer) AS n_false,
       median(price) FILTER (answer) AS median_true, median(price) FILTER (NOT answer) AS median_false,
       100 * (median_true - median_false) / median_false AS gap_pct
FROM priced_ads UNPIVOT INCLUDE NULLS (answer FOR column_name IN (
    amoblado, businesscenter, gimnasio, laundry, calefaccion, aireac, recepcion, estacionamiento, jacuzzi,
    seguridad, pileta, canchatennis, "sum"
))
WHERE zone_name IS NOT NULL
GROUP BY zone_name, column_name
