-- uses: standard_members, member_summary
SELECT province, loyalty_card, gender, member_status,
       count(*) AS member_count,
       $ratio(sum(clv), count(*))::DECIMAL(12,2) AS avg_clv,
       sum(total_flights)::BIGINT AS total_flights,
       sum(total_distance)::BIGINT AS total_distance
FROM standard_members JOIN member_summary USING (loyalty_number, member_status)
GROUP BY CUBE (province, loyalty_card, gender, member_status)
HAVING count(*) > 0
