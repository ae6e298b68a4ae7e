SELECT min(province) AS province, min(gender) AS gender, count(*) AS member_count,
       $ratio(sum(clv), count(*))::DECIMAL(12,2) AS avg_clv
FROM loaded_members
GROUP BY $fold(province), $fold(gender)
