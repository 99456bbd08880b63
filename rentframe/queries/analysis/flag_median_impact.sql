-- uses: build_features
WITH medians AS (
    FROM (
        SELECT median(precio_pesos_constantes) AS median_overall,
               median(if(COLUMNS([
                   'amoblado', 'businesscenter', 'gimnasio', 'laundry', 'calefaccion', 'aireac', 'recepcion',
                   'estacionamiento', 'jacuzzi', 'seguridad', 'pileta', 'canchatennis', 'luxuryamenities'
               ]), precio_pesos_constantes, NULL)) AS "\0"
        FROM build_features
    ) UNPIVOT INCLUDE NULLS (median_true FOR column_name IN (COLUMNS(* EXCLUDE (median_overall))))
)
SELECT column_name, median_true, median_overall,
       if(median_true IS NULL, 0, 100 * (median_true - median_overall) / nullif(median_overall, 0)) AS impact_pct,
       (row_number() OVER (ORDER BY impact_pct DESC NULLS LAST, column_name))::INTEGER AS position
FROM medians
