-- Listing counts per city and price band.
SELECT ville,
       count(*) FILTER (WHERE categorie_prix = 'Economique') AS economique,
       count(*) FILTER (WHERE categorie_prix = 'Moyen standing') AS moyen_standing,
       count(*) FILTER (WHERE categorie_prix = 'Haut standing') AS haut_standing,
       count(*) FILTER (WHERE categorie_prix = 'Luxe') AS luxe,
       count(*) AS listings
FROM clean_listings GROUP BY ville
