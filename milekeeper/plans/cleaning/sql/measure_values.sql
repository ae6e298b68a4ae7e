-- uses: activity_records
-- One row per activity row and measure. Every measure has a row even if there is no activity.
SELECT measure, row_id, loyalty_number, activity_date, value
FROM (VALUES ('total_flights'), ('distance'), ('points_accumulated'), ('points_redeemed'),
             ('dollar_cost_points_redeemed')) measures(measure)
LEFT JOIN (FROM activity_records UNPIVOT INCLUDE NULLS (value FOR measure IN (
    total_flights, distance, points_accumulated, points_redeemed, dollar_cost_points_redeemed
))) USING (measure)
