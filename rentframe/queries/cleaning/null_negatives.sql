SELECT row_id, if(banos < 0, NULL, banos) AS banos, if(cocheras < 0, NULL, cocheras) AS cocheras FROM listings
