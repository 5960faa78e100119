-- Temperatures with missing numbers filled by the exact column median; rows missing text dropped.
WITH m AS (
  SELECT quantile_cont(AverageTemperature, 0.5) FILTER (WHERE NOT isnan(AverageTemperature)) AS mt,
         quantile_cont(AverageTemperatureUncertainty, 0.5) FILTER (WHERE NOT isnan(AverageTemperatureUncertainty)) AS mu
  FROM city_temperatures
)
SELECT dt, CASE WHEN AverageTemperature IS NULL OR isnan(AverageTemperature) THEN m.mt ELSE AverageTemperature END AS AverageTemperature,
       CASE WHEN AverageTemperatureUncertainty IS NULL OR isnan(AverageTemperatureUncertainty) THEN m.mu ELSE AverageTemperatureUncertainty END AS AverageTemperatureUncertainty,
       City, Country, Latitude, Longitude
FROM city_temperatures, m
WHERE dt IS NOT NULL AND City IS NOT NULL AND Country IS NOT NULL AND Latitude IS NOT NULL AND Longitude IS NOT NULL
