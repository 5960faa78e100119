-- Complete, distinct airport rows; seven renamed columns.
SELECT type, name, iso_country AS country, iso_region AS region, municipality, iata_code AS IATA_code, local_code FROM (
  SELECT DISTINCT * FROM airport_codes
  WHERE ident IS NOT NULL AND type IS NOT NULL AND name IS NOT NULL AND elevation_ft IS NOT NULL AND NOT isnan(elevation_ft)
    AND continent IS NOT NULL AND iso_country IS NOT NULL AND iso_region IS NOT NULL AND municipality IS NOT NULL
    AND gps_code IS NOT NULL AND iata_code IS NOT NULL AND local_code IS NOT NULL AND coordinates IS NOT NULL
)
