-- uses: upsert_current_ads, build_monthly_listings
-- By brute force: every ad is measured against every other with as many rooms.
WITH ads AS (
    SELECT DISTINCT ad_id, c.stotalm2, c.ambientes, precio_pesos_constantes AS price,
           exact_longitude AS x, exact_latitude AS y
    FROM upsert_current_ads c JOIN build_monthly_listings USING (ad_id, event_id) JOIN ad_events USING (ad_id, event_id)
    WHERE c.stotalm2 > 0 AND c.ambientes > 0 AND price > 0 AND abs(x) <= 180 AND abs(y) <= 90
), nearest AS (
    SELECT a.ad_id, b.ad_id AS other, b.price / b.stotalm2 AS per_m2,
           round(2 * 6371000 * asin(sqrt(least(1,
               pow(sin(radians(b.y - a.y) / 2), 2)
               + cos(radians(a.y)) * cos(radians(b.y)) * pow(sin(radians(b.x - a.x) / 2), 2)
           ))))::BIGINT AS metres
    FROM ads a JOIN ads b ON a.ambientes = b.ambientes AND a.ad_id <> b.ad_id
    QUALIFY row_number() OVER (PARTITION BY a.ad_id ORDER BY metres, other) <= 10
)
SELECT ad_id, price, coalesce(list(other ORDER BY metres, other) FILTER (other IS NOT NULL), []) AS comparable_ids,
       max(metres) AS radius_m, stotalm2 * median(per_m2) AS estimated_price, price / estimated_price AS price_ratio
FROM ads LEFT JOIN nearest USING (ad_id)
GROUP BY ad_id, price, stotalm2
