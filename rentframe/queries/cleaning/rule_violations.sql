-- uses: dedup_rows
SELECT row_id, 'cocheras' AS column_name, 'null_negatives' AS rule, cocheras::DOUBLE AS old_value
FROM dedup_rows WHERE cocheras < 0
UNION ALL SELECT row_id, 'banos', 'null_negatives', banos FROM dedup_rows WHERE banos < 0
UNION ALL SELECT row_id, 'stotalm2', 'null_zero_surface', stotalm2 FROM dedup_rows WHERE stotalm2 = 0
UNION ALL SELECT row_id, 'sconstrm2', 'null_zero_surface', sconstrm2 FROM dedup_rows WHERE sconstrm2 = 0
UNION ALL SELECT row_id, 'ambientes', 'null_zero_rooms', ambientes FROM dedup_rows WHERE ambientes = 0
UNION ALL SELECT row_id, 'dormitorios', 'room_consistency', dormitorios
FROM dedup_rows WHERE dormitorios > ambientes AND ambientes <> 0
UNION ALL SELECT row_id, 'sconstrm2', 'surface_consistency', sconstrm2
FROM dedup_rows WHERE sconstrm2 > stotalm2 AND stotalm2 <> 0 AND sconstrm2 <> 0
