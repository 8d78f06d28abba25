-- First and second single-space-separated words of the scientific name.
SELECT row_id, siteID, individualID, scientificName,
       split_part(scientificName, ' ', 1) AS GENUS,
       split_part(scientificName, ' ', 2) AS SPECIES
FROM tree_tags
