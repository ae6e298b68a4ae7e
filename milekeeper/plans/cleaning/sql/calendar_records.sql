SELECT row_id,
       $day(calendar_date) AS date,
       $day(start_of_year) AS start_of_year,
       $day(start_of_quarter) AS start_of_quarter,
       $day(start_of_month) AS start_of_month
FROM raw_calendar
