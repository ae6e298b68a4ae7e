-- uses: keyed_activity, standard_members
SELECT activity_date, loyalty_card,
       coalesce(sum(total_flights), 0) AS total_flights,
       coalesce(sum(distance), 0) AS total_distance,
       count(DISTINCT loyalty_number) FILTER (total_flights > 0) AS flying_members
FROM keyed_activity LEFT JOIN standard_members USING (loyalty_number)
GROUP BY ALL
