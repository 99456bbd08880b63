-- uses: build_features
WITH cells AS (
    SELECT column_name, value_number, NULL AS value_text, precio_pesos_constantes
    FROM build_features
    UNPIVOT (value_number FOR column_name IN (dormitorios, banos, ambientes, cocheras, year, mes_listing))
    UNION ALL
    SELECT column_name, NULL, value_text, precio_pesos_constantes
    FROM build_features UNPIVOT (value_text FOR column_name IN (ite_add_state_name, ite_tipo_prod))
), medians AS (
    SELECT column_name, value_number, value_text, median(precio_pesos_constantes) AS median_group,
           (SELECT median(precio_pesos_constantes) FROM build_features) AS median_overall
    FROM cells
    GROUP BY column_name, value_number, value_text
), impacts AS (
    SELECT *, 100 * (median_group - median_overall) / nullif(median_overall, 0) AS impact_pct FROM medians
)
SELECT column_name,
       (row_number() OVER (PARTITION BY column_name ORDER BY value_number, impact_pct DESC NULLS LAST, value_text))
           ::INTEGER AS position,
       * EXCLUDE (column_name)
FROM impacts
