-- uses: clean_listings, raw_ads, distinct_export_ads, cleaned(distinct_export_ads)
WITH first_seen AS (
    SELECT min(line_id) AS line_id, count(*) = count(line_id) AS is_new, * EXCLUDE (line_id)
    FROM (
        SELECT NULL AS line_id, * EXCLUDE (row_id) FROM raw_ads
        UNION ALL SELECT * FROM distinct_export_ads
    )
    GROUP BY ALL
)
SELECT 'listings' AS source, row_id AS source_id, * EXCLUDE (row_id) FROM clean_listings
UNION ALL
SELECT 'export', *
FROM cleaned(distinct_export_ads)
WHERE row_id IN (SELECT line_id FROM first_seen WHERE is_new)
