-- uses: standard_members, member_summary
SELECT loyalty_number, province, loyalty_card, total_distance,
       (rank() OVER (PARTITION BY province, loyalty_card ORDER BY total_distance DESC))::INT
           AS distance_rank
FROM standard_members JOIN member_summary USING (loyalty_number)
WHERE months_recorded > 0
QUALIFY distance_rank <= 10
