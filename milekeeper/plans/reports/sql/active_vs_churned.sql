SELECT if(cancellation_date IS NULL, 'Active', 'Churned') AS member_status,
       count(DISTINCT loyalty_number) AS member_count,
       $ratio(sum(total_flights), count(activity_date))::DECIMAL(12,2) AS avg_monthly_flights,
       $ratio(sum(points_accumulated), count(activity_date))::DECIMAL(12,2) AS avg_points_earned
FROM loaded_members LEFT JOIN loaded_activity USING (loyalty_number)
GROUP BY ALL
