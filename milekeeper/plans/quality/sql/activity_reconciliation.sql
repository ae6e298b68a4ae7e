-- uses: measure_values, clean_activity
WITH fates AS (
    SELECT measure, value,
           CASE WHEN value < 0 THEN 'negative'
                WHEN loyalty_number IS NULL OR activity_date IS NULL THEN 'unkeyed'
                WHEN loyalty_number NOT IN (SELECT loyalty_number FROM clean_members) THEN 'orphan'
                ELSE 'kept' END AS fate
    FROM measure_values
), cleaned AS (
    SELECT coalesce(sum(COLUMNS(* EXCLUDE (loyalty_number, activity_date))), 0)::DECIMAL(38,10)
    FROM clean_activity
)
SELECT measure,
       coalesce(sum(value), 0) AS raw_total,
       coalesce(sum(value) FILTER (fate = 'negative'), 0) AS negative_total,
       coalesce(sum(value) FILTER (fate = 'unkeyed'), 0) AS unkeyed_total,
       coalesce(sum(value) FILTER (fate = 'orphan'), 0) AS orphan_total,
       coalesce(sum(value) FILTER (fate = 'kept'), 0) AS kept_total,
       clean_total
FROM fates JOIN (UNPIVOT cleaned ON COLUMNS(*) INTO NAME measure VALUE clean_total) USING (measure)
GROUP BY measure, clean_total
