-- uses: build_features
SELECT * EXCLUDE (antiguedad, id_grid, sconstrm2, recepcion, businesscenter, jacuzzi, canchatennis)
         REPLACE (coalesce(businesscenter OR jacuzzi OR canchatennis, false) AS luxuryamenities)
FROM build_features
WHERE precio_pesos_constantes IS NOT NULL
