SELECT row_id, if(dormitorios > ambientes, NULL, dormitorios) AS dormitorios, ambientes FROM listings
