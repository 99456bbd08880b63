-- uses: prepared(clean_listings)
SELECT * FROM prepared(clean_listings)
