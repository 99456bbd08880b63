-- uses: first_pass($table)
-- The ads of a table under the final cleaning settings.
SELECT * EXCLUDE (
           cisterna, accesointernet, areajuegosinfantiles, chimenea, ascensor, estacionamientovisitas,
           salondeusosmul, salonfiestas, meses_desde_comienzo, mes_listing
       ),
       salondeusosmul OR salonfiestas AS "sum", meses_desde_comienzo, mes_listing
FROM first_pass($table)
