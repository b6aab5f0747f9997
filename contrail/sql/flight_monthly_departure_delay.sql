-- Mean departure delay for each month of the year over the flight history.
-- The month comes from a readable FL_DATE (trimmed of spaces, yyyy-MM-dd with an
-- optional HH:mm:ss); other dates form the NULL month. Years are pooled.
SELECT month(CASE WHEN trim(FL_DATE) RLIKE '^[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?\\z'
                  THEN try_cast(trim(FL_DATE) AS TIMESTAMP_NTZ) END) AS month,
       avg(DEP_DELAY) AS avg_dep_delay
FROM IDENTIFIER(:flight_table)
GROUP BY 1
ORDER BY month NULLS FIRST
