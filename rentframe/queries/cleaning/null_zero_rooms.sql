SELECT row_id, nullif(ambientes, 0) AS ambientes FROM listings
