WITH ads AS (
    SELECT 'dev' AS dataset, row_id AS id, ite_add_state_name, ite_tipo_prod FROM listings
    UNION ALL SELECT 'holdout', id, ite_add_state_name, ite_tipo_prod FROM holdout_listings
), with_categories AS (
    SELECT *, (SELECT coalesce(list_sort(list_distinct(list(ite_add_state_name))), []) FROM listings) AS zones,
           (SELECT coalesce(list_sort(list_distinct(list(ite_tipo_prod))), []) FROM listings) AS conditions
    FROM ads
)
SELECT dataset, id,
       [if(category = ite_add_state_name, 1, 0) FOR category IN zones] AS zone_onehot,
       [if(category = ite_tipo_prod, 1, 0) FOR category IN conditions] AS condition_onehot
FROM with_categories
