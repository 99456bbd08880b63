-- uses: cleaned(distinct_export_ads)
-- The clean ads of the export, with an id by which to pair their values.
SELECT * FROM cleaned(distinct_export_ads)
