WITH banded AS (
    SELECT *, sum(clv) OVER () AS all_clv,
           10 * (row_number() OVER (ORDER BY clv DESC, loyalty_number) - 1)
               // count(*) OVER () AS band
    FROM loaded_members
)
SELECT (band + 1)::INT AS decile, count(*) AS member_count,
       min(clv) AS min_clv, max(clv) AS max_clv,
       sum(clv)::DECIMAL(28,2) AS total_clv,
       $ratio(100 * sum(clv), max(all_clv)) AS clv_share_pct,
       $ratio(100 * count(cancellation_date), count(*))::DECIMAL(5,2) AS churn_rate_pct
FROM banded
GROUP BY band
