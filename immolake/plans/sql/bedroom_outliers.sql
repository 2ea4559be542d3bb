-- Clean listings with fewer than 0 or more than 20 bedrooms.
SELECT annonce_id, nb_chambres FROM clean_listings WHERE nb_chambres < 0 OR nb_chambres > 20
