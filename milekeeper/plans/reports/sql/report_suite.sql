-- uses: tier_value_profile, members_by_region, activity_by_tier, monthly_trend
-- uses: redemption_by_education, cohort_churn, active_vs_churned, top_members
WITH reports(report, key_1, key_2, position, measures) AS (
    SELECT 'tier_value_profile', loyalty_card, '',
           row_number() OVER (ORDER BY avg_clv DESC, loyalty_card),
           MAP {'total_members': total_members, 'avg_clv': avg_clv, 'avg_salary': avg_salary,
                'min_salary': min_salary, 'max_salary': max_salary}
    FROM tier_value_profile
    UNION ALL
    SELECT 'members_by_region', province, gender,
           row_number() OVER (ORDER BY member_count DESC, province, gender),
           MAP {'member_count': member_count, 'avg_clv': avg_clv}
    FROM members_by_region
    UNION ALL
    SELECT 'activity_by_tier', loyalty_card, '',
           row_number() OVER (ORDER BY total_distance_miles DESC, loyalty_card),
           MAP {'aggregate_flights': aggregate_flights,
                'total_distance_miles': total_distance_miles,
                'avg_distance_per_period': avg_distance_per_period}
    FROM activity_by_tier
    UNION ALL
    SELECT 'monthly_trend', activity_year::VARCHAR, activity_month::VARCHAR,
           row_number() OVER (ORDER BY activity_year, activity_month),
           MAP {'total_flights_booked': total_flights_booked,
                'total_flight_distance': total_flight_distance}
    FROM monthly_trend
    UNION ALL
    SELECT 'redemption_by_education', education, '',
           row_number() OVER (ORDER BY total_points_earned DESC, education),
           MAP {'total_points_earned': total_points_earned,
                'total_points_redeemed': total_points_redeemed,
                'total_redemption_cost_usd': total_redemption_cost_usd,
                'redemption_rate_pct': redemption_rate_pct}
    FROM redemption_by_education
    UNION ALL
    SELECT 'cohort_churn', enrollment_cohort_year::VARCHAR, '',
           row_number() OVER (ORDER BY enrollment_cohort_year),
           MAP {'total_enrolled': total_enrolled, 'total_cancelled': total_cancelled,
                'churn_rate_pct': churn_rate_pct}
    FROM cohort_churn
    UNION ALL
    SELECT 'active_vs_churned', member_status, '', row_number() OVER (ORDER BY member_status),
           MAP {'member_count': member_count, 'avg_monthly_flights': avg_monthly_flights,
                'avg_points_earned': avg_points_earned}
    FROM active_vs_churned
    UNION ALL
    SELECT 'top_members', loyalty_number::VARCHAR, '',
           row_number() OVER (ORDER BY total_distance DESC, loyalty_number),
           MAP {'clv': clv, 'total_flights': total_flights, 'total_distance': total_distance}
    FROM top_members
)
SELECT report, key_1, key_2, unnest(map_keys(measures)) AS measure, position::INT AS row_position,
       unnest(map_values(measures))::DECIMAL(28,2) AS measure_value
FROM reports
