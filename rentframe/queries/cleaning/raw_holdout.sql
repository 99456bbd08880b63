-- The holdout set in the layout of the development set.
SELECT id AS row_id,
       * EXCLUDE (id) REPLACE (
           if(isnan(stotalm2), NULL, stotalm2) AS stotalm2,
           if(isnan(sconstrm2), NULL, sconstrm2) AS sconstrm2,
           if(isnan(longitude), NULL, longitude) AS longitude,
           if(isnan(latitude), NULL, latitude) AS latitude
       ),
       NULL::DOUBLE AS precio_pesos_constantes
FROM holdout_listings
