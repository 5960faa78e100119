-- Complete United States readings with year and month text.
SELECT dt AS datetime, AverageTemperature AS Avg_temp, AverageTemperatureUncertainty AS Avg_temp_uncert,
       City AS city, Country AS country, split_part(dt, '-', 1) AS year, split_part(dt, '-', 2) AS month
FROM city_temperatures
WHERE COLUMNS(*) IS NOT NULL AND NOT isnan(AverageTemperature) AND NOT isnan(AverageTemperatureUncertainty)
  AND Country = 'United States'
