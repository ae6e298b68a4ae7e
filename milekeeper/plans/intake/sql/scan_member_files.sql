-- uses: accepted_records
SELECT file_id, record_no,
       $key(cell['loyalty_number']) AS loyalty_number,
       $text(cell['country']) AS country,
       $text(cell['province']) AS province,
       $text(cell['city']) AS city,
       $text(cell['postal_code']) AS postal_code,
       $text(cell['gender']) AS gender,
       $text(cell['education']) AS education,
       $number(cell['salary']) AS salary,
       $text(cell['marital_status']) AS marital_status,
       $text(cell['loyalty_card']) AS loyalty_card,
       $number(cell['clv']) AS clv,
       $text(cell['enrollment_type']) AS enrollment_type,
       $month(cell['enrollment_year'], cell['enrollment_month']) AS enrollment_date,
       $month(cell['cancellation_year'], cell['cancellation_month']) AS cancellation_date
FROM accepted_records WHERE feed = 'members'
