-- uses: standard_members, member_summary
WITH members AS (
    SELECT enrollment_type, loyalty_card, date_trunc('month', enrollment_date) AS joined,
           total_flights, $fold(enrollment_type) = 'regular' AS is_control
    FROM standard_members JOIN member_summary USING (loyalty_number)
), campaigners AS (
    SELECT *, (SELECT avg(c.total_flights) FROM members c
               WHERE c.is_control AND c.joined = m.joined AND c.loyalty_card = m.loyalty_card
              ) AS control_flights
    FROM members m WHERE NOT is_control
)
SELECT enrollment_type, count(*) AS member_count, count(control_flights) AS matched_members,
       avg(total_flights) FILTER (control_flights IS NOT NULL) AS avg_flights,
       avg(control_flights) AS avg_control_flights,
       avg_flights / nullif(avg_control_flights, 0) AS lift
FROM campaigners
GROUP BY enrollment_type
