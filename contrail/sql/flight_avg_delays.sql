-- Overall mean departure and arrival delay of the flight history.
SELECT avg(DEP_DELAY) AS avg_dep_delay, avg(ARR_DELAY) AS avg_arr_delay
FROM IDENTIFIER(:flight_table)
