-- Flights and mean delays per operator, with carrier codes normalised
-- (exports hold lower-case and padded codes for the same carrier).
SELECT upper(trim(CARRIER)) AS carrier, count(*) AS flights,
       avg(DEP_DELAY) AS avg_dep_delay, avg(ARR_DELAY) AS avg_arr_delay
FROM flight_log
GROUP BY 1
