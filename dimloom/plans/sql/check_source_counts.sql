-- Raw and cleaned row counts of the four immigration inputs.
SELECT *, source_rows - target_rows AS removed FROM (
SELECT 'immigration_records' AS source_table, (SELECT count(*) FROM immigration_records) AS source_rows,
       'clean_immigration' AS target_table, (SELECT count(*) FROM (SELECT cicid, i94yr AS immig_year, i94mon AS immig_month, CAST(trunc(i94cit) AS INTEGER) AS city_code,
       CAST(trunc(i94res) AS INTEGER) AS country_code, i94port AS departure_port, CAST(trunc(arrdate) AS INTEGER) AS arrival_date,
       CAST(trunc(i94mode) AS INTEGER) AS immig_mode, i94addr AS arrival_port,
       CASE WHEN isnan(depdate) THEN NULL ELSE trunc(depdate) END AS departure_date,
       CAST(trunc(i94bir) AS INTEGER) AS age, CAST(trunc(i94visa) AS INTEGER) AS visa_type, count, dtadfile, visapost,
       occup AS occupation, entdepa AS arrival_flag, entdepd AS departure_flag, entdepu AS update_flag, matflag AS match_flag,
       CAST(trunc(biryear) AS INTEGER) AS birth_year, dtaddto AS date_to_stay, gender, insnum AS INSnum, airline,
       CAST(trunc(admnum) AS BIGINT) AS admission_number, fltno AS flight_num, visatype AS admission_class
FROM immigration_records
WHERE airline IS NOT NULL AND gender IS NOT NULL AND visapost IS NOT NULL
  AND NOT (i94cit IS NULL OR isnan(i94cit)) AND NOT (i94res IS NULL OR isnan(i94res)) AND NOT (i94bir IS NULL OR isnan(i94bir))
  AND NOT (biryear IS NULL OR isnan(biryear)) AND NOT (admnum IS NULL OR isnan(admnum)) AND NOT (arrdate IS NULL OR isnan(arrdate))
  AND NOT (i94mode IS NULL OR isnan(i94mode)) AND NOT (i94visa IS NULL OR isnan(i94visa)))) AS target_rows
UNION ALL SELECT 'airport_codes', (SELECT count(*) FROM airport_codes), 'clean_airports', (SELECT count(*) FROM (SELECT type, name, iso_country AS country, iso_region AS region, municipality, iata_code AS IATA_code, local_code FROM (
  SELECT DISTINCT * FROM airport_codes
  WHERE ident IS NOT NULL AND type IS NOT NULL AND name IS NOT NULL AND elevation_ft IS NOT NULL AND NOT isnan(elevation_ft)
    AND continent IS NOT NULL AND iso_country IS NOT NULL AND iso_region IS NOT NULL AND municipality IS NOT NULL
    AND gps_code IS NOT NULL AND iata_code IS NOT NULL AND local_code IS NOT NULL AND coordinates IS NOT NULL
)))
UNION ALL SELECT 'us_city_demographics', (SELECT count(*) FROM us_city_demographics), 'clean_demographics', (SELECT count(*) FROM (SELECT city, state, median_age, male_population AS male_portion, female_population AS female_portion,
       total_population AS total_portion, CAST(trunc(number_of_veterans) AS INTEGER) AS num_veterans, foreign_born,
       average_household_size AS avg_houshold_size, state_code, race, count
FROM us_city_demographics
WHERE COLUMNS(*) IS NOT NULL
  AND NOT isnan(median_age) AND NOT isnan(male_population) AND NOT isnan(female_population) AND NOT isnan(number_of_veterans)
  AND NOT isnan(foreign_born) AND NOT isnan(average_household_size)))
UNION ALL SELECT 'city_temperatures', (SELECT count(*) FROM city_temperatures), 'clean_temperatures', (SELECT count(*) FROM (SELECT dt AS datetime, AverageTemperature AS Avg_temp, AverageTemperatureUncertainty AS Avg_temp_uncert,
       City AS city, Country AS country, split_part(dt, '-', 1) AS year, split_part(dt, '-', 2) AS month
FROM city_temperatures
WHERE COLUMNS(*) IS NOT NULL AND NOT isnan(AverageTemperature) AND NOT isnan(AverageTemperatureUncertainty)
  AND Country = 'United States'))
)
