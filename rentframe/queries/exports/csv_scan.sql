-- uses: export_fields, csv_rejected_lines
SELECT line_id, f[1]::BIGINT AS id_grid, f[2] AS meslisting, f[3] AS tipopropiedad,
       f[4]::DOUBLE AS stotalm2, f[5]::DOUBLE AS sconstrm2, f[6]::INTEGER AS dormitorios,
       f[7]::INTEGER AS banos, f[8]::INTEGER AS ambientes, f[9] AS sitioorigen, f[10] AS amoblado,
       f[11] AS antiguedad, f[12] AS cisterna, f[13] AS accesointernet, f[14] AS businesscenter,
       f[15] AS gimnasio, f[16] AS laundry, f[17] AS calefaccion, f[18] AS salondeusosmul, f[19] AS aireac,
       f[20] AS recepcion, f[21] AS estacionamiento, f[22] AS jacuzzi, f[23] AS areajuegosinfantiles,
       f[24] AS chimenea, f[25] AS ascensor, f[26] AS salonfiestas, f[27] AS seguridad, f[28] AS pileta,
       f[29]::INTEGER AS cocheras, f[30]::DOUBLE AS pistajogging, f[31] AS estacionamientovisitas,
       f[32]::DOUBLE AS lobby, f[33]::DOUBLE AS localescomerciales, f[34] AS sistcontraincendios,
       f[35]::DOUBLE AS areaparrillas, f[36] AS canchatennis, f[37] AS areacine, f[38] AS ite_add_city_name,
       f[39] AS ite_add_state_name, f[40] AS ite_add_neighborhood_name, f[41] AS ite_tipo_prod,
       f[42]::DOUBLE AS longitude, f[43]::DOUBLE AS latitude, f[44]::INTEGER AS year,
       f[45]::DOUBLE AS precio_pesos_constantes
FROM (SELECT line_id, list(text ORDER BY position) AS f FROM export_fields GROUP BY line_id)
ANTI JOIN csv_rejected_lines USING (line_id)
