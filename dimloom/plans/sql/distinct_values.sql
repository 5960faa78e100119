-- Frequency of each port of entry (NULL is one value).
SELECT i94port AS value, count(*) AS rows FROM immigration_records GROUP BY i94port
