-- Complete city rows; short names; veterans as INT.
SELECT city, state, median_age, male_population AS male_portion, female_population AS female_portion,
       total_population AS total_portion, CAST(trunc(number_of_veterans) AS INTEGER) AS num_veterans, foreign_born,
       average_household_size AS avg_houshold_size, state_code, race, count
FROM us_city_demographics
WHERE COLUMNS(*) IS NOT NULL
  AND NOT isnan(median_age) AND NOT isnan(male_population) AND NOT isnan(female_population) AND NOT isnan(number_of_veterans)
  AND NOT isnan(foreign_born) AND NOT isnan(average_household_size)
