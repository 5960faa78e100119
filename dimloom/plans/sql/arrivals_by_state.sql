-- Distinct arrivals per state against the residents of its cities.
WITH a AS (
  SELECT i94addr AS state_code, count(*) AS arrivals, count_if(i94visa = 1) AS business, count_if(i94visa = 2) AS pleasure, count_if(i94visa = 3) AS students
  FROM (SELECT DISTINCT * EXCLUDE (_c0) FROM immigration_records) GROUP BY 1
),
s AS (
  SELECT state_code, CAST(sum(residents) AS BIGINT) AS city_residents
  FROM (SELECT state_code, city, max(total_population) AS residents FROM us_city_demographics GROUP BY 1, 2) GROUP BY 1
)
SELECT a.*, city_residents, 1000.0 * arrivals / nullif(city_residents, 0) AS arrivals_per_1000 FROM a LEFT JOIN s USING (state_code)
