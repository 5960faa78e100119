-- Visits, median stay in days and departures after the permitted date, each distinct record once.
WITH v AS (SELECT DISTINCT * EXCLUDE (_c0) FROM immigration_records),
d AS (SELECT *, CASE WHEN regexp_full_match(dtaddto, '[0-9]{8}') AND dtaddto[5:8] <> '0000' THEN try_strptime(dtaddto, '%m%d%Y')::DATE END AS permitted FROM v)
SELECT i94cit, i94visa, count(*) AS visits, count(depdate) AS departed, median(depdate - arrdate) AS median_days,
       count(*) FILTER (WHERE depdate > permitted - DATE '1960-01-01') AS overstays
FROM d GROUP BY i94cit, i94visa
