-- uses: parsed($table)
-- The ads of a table under the cautious cleaning settings.
SELECT row_id, id_grid,
       nullif(r.stotalm2, 0) AS stotalm2,
       if(r.sconstrm2 > nullif(r.stotalm2, 0), NULL, nullif(r.sconstrm2, 0)) AS sconstrm2,
       if(r.dormitorios > nullif(r.ambientes, 0), NULL, r.dormitorios) AS dormitorios,
       if(r.banos < 0, NULL, r.banos) AS banos,
       nullif(r.ambientes, 0) AS ambientes,
       p.amoblado, p.age AS antiguedad, p.cisterna, p.accesointernet, p.businesscenter, p.gimnasio, p.laundry,
       p.calefaccion, p.salondeusosmul, p.aireac, p.recepcion, p.estacionamiento, p.jacuzzi,
       p.areajuegosinfantiles, p.chimenea, p.ascensor, p.salonfiestas, p.seguridad, p.pileta,
       if(r.cocheras < 0, NULL, r.cocheras) AS cocheras,
       p.estacionamientovisitas, p.canchatennis, ite_add_city_name, ite_add_state_name,
       ite_add_neighborhood_name, ite_tipo_prod, longitude, latitude, year, precio_pesos_constantes,
       (listed - DATE '2021-01-01') / 30.44::DOUBLE AS meses_desde_comienzo,
       month(listed)::INTEGER AS mes_listing
FROM $table r JOIN parsed($table) p USING (row_id)
