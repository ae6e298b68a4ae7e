-- uses: standard_members
WITH members AS (
    SELECT *, date_trunc('month', enrollment_date) AS month FROM standard_members
), months AS (
    SELECT enrollment_type, count(*) AS gross, count(*) - count(cancellation_date) AS net,
           (SELECT count(*) FROM members e WHERE e.month = c.month) AS everyone,
           (SELECT count(*) FROM members e WHERE e.month = c.month - INTERVAL 1 YEAR) AS earlier
    FROM members c WHERE $fold(enrollment_type) <> 'regular'
    GROUP BY enrollment_type, month
)
SELECT enrollment_type, count(*) AS campaign_months,
       sum(gross)::BIGINT AS gross_enrollments,
       sum(net)::BIGINT AS net_enrollments,
       sum(everyone)::BIGINT AS all_enrollments,
       sum(earlier)::BIGINT AS prior_year_enrollments,
       $ratio(100 * sum(everyone - earlier), sum(earlier)) AS growth_pct
FROM months
GROUP BY enrollment_type
