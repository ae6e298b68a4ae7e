-- uses: accepted_records
WITH totals AS (
    SELECT $key(cell['loyalty_number']) AS loyalty_number,
           $month(cell['year'], cell['month']) AS activity_date,
           count(*) AS record_count,
           sum($usable($number(cell['total_flights']))) AS flights,
           sum($usable($number(cell['distance']))) AS distance,
           sum($usable($number(cell['points_accumulated']))) AS earned,
           sum($usable($number(cell['points_redeemed']))) AS redeemed,
           sum($usable($number(cell['dollar_cost_points_redeemed']))) AS cost
    FROM accepted_records
    WHERE file_id IN (SELECT min(file_id) FROM csv_files WHERE feed = 'activity' GROUP BY csv_text)
    GROUP BY ALL
)
SELECT loyalty_number, activity_date, record_count,
       $units(flights) AS total_flights,
       $units(distance) AS distance,
       $cents(earned) AS points_accumulated,
       $units(redeemed) AS points_redeemed,
       $cents(cost) AS dollar_cost_points_redeemed
FROM totals WHERE loyalty_number IS NOT NULL AND activity_date IS NOT NULL
