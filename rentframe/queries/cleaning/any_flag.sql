-- uses: normalize_booleans
SELECT row_id, businesscenter, recepcion, estacionamiento, jacuzzi, canchatennis,
       coalesce(businesscenter OR recepcion OR estacionamiento OR jacuzzi OR canchatennis, false)
           AS luxuryamenities
FROM normalize_booleans
