-- The development set with NaN as null.
SELECT * REPLACE (
    if(isnan(stotalm2), NULL, stotalm2) AS stotalm2,
    if(isnan(sconstrm2), NULL, sconstrm2) AS sconstrm2,
    if(isnan(pistajogging), NULL, pistajogging) AS pistajogging,
    if(isnan(lobby), NULL, lobby) AS lobby,
    if(isnan(localescomerciales), NULL, localescomerciales) AS localescomerciales,
    if(isnan(areaparrillas), NULL, areaparrillas) AS areaparrillas,
    if(isnan(longitude), NULL, longitude) AS longitude,
    if(isnan(latitude), NULL, latitude) AS latitude,
    if(isnan(precio_pesos_constantes), NULL, precio_pesos_constantes) AS precio_pesos_constantes
)
FROM listings
