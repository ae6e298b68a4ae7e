SELECT min(loyalty_card) AS loyalty_card,
       count(*) AS total_members,
       $ratio(sum(clv), count(*))::DECIMAL(12,2) AS avg_clv,
       $ratio(sum(salary), count(*))::DECIMAL(12,2) AS avg_salary,
       min(salary) AS min_salary,
       max(salary) AS max_salary
FROM loaded_members
GROUP BY $fold(loyalty_card)
