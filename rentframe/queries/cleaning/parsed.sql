-- The flags, age and listing date of each ad of a table, read from their text.
SELECT row_id,
       MAP {'1': true, '1.0': true, 'sí': true, 'si': true, 'yes': true, '0': false, '0.0': false, 'no': false}[
           lower(regexp_replace(
               COLUMNS([
                   'amoblado', 'cisterna', 'accesointernet', 'businesscenter', 'gimnasio', 'laundry',
                   'calefaccion', 'salondeusosmul', 'aireac', 'recepcion', 'estacionamiento', 'jacuzzi',
                   'areajuegosinfantiles', 'chimenea', 'ascensor', 'salonfiestas', 'seguridad', 'pileta',
                   'estacionamientovisitas', 'canchatennis'
               ]),
               '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g'
           ))
       ] AS "\0",
       if(lower(antiguedad) = 'a estrenar', 0, try_cast(regexp_extract(antiguedad, '[0-9]+') AS DOUBLE)) AS age,
       CASE WHEN regexp_full_match(meslisting, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND meslisting >= '0001'
            THEN try_cast(meslisting AS DATE) END AS listed
FROM $table
