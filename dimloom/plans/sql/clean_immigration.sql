-- Arrivals with airline, gender and visa post, and every coded integer present.
SELECT cicid, i94yr AS immig_year, i94mon AS immig_month, CAST(trunc(i94cit) AS INTEGER) AS city_code,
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
  AND NOT (i94mode IS NULL OR isnan(i94mode)) AND NOT (i94visa IS NULL OR isnan(i94visa))
