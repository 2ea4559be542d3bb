-- Groups of at least two listings identical in location, type, transaction, price, surface, bedrooms.
SELECT ville, quartier, type_bien, "transaction", prix_mad, surface_m2, nb_chambres,
       count(*) AS listings, min(annonce_id) AS first_id
FROM clean_listings
GROUP BY ville, quartier, type_bien, "transaction", prix_mad, surface_m2, nb_chambres
HAVING count(*) >= 2
