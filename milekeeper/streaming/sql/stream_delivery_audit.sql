-- uses: activity_records, measure_values
SELECT delivered_at::DATE AS delivery_day, count(*) AS row_count,
       count(*) - count(a.loyalty_number) AS missing_keys,
       count(*) - count(activity_date) AS invalid_dates,
       count(*) FILTER (row_id IN (SELECT row_id FROM measure_values WHERE value < 0))
           AS negative_rows
FROM activity_records a JOIN raw_activity USING (row_id)
GROUP BY ALL
