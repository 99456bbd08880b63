SELECT id, ite_add_state_name, ambientes, if(isnan(stotalm2), NULL, stotalm2) AS stotalm2
FROM holdout_listings
