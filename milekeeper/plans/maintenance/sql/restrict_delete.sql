SELECT loyalty_number,
       CASE WHEN loyalty_number NOT IN (SELECT loyalty_number FROM loaded_members) THEN 'unknown'
            WHEN loyalty_number IN (SELECT loyalty_number FROM loaded_activity) THEN 'blocked'
            ELSE 'deleted' END AS outcome,
       count(DISTINCT request_id) AS request_count,
       count(DISTINCT activity_date) AS activity_rows
FROM delete_requests LEFT JOIN loaded_activity USING (loyalty_number)
WHERE loyalty_number IS NOT NULL
GROUP BY loyalty_number
