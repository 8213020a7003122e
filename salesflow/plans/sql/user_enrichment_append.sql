-- Every user row with its department names.
SELECT u.user_id, u.user_name, d.dept_name, CAST(epoch_ms(u.create_date) AS DATE) AS create_date
FROM app_users u JOIN user_depts b ON b.user_id = u.user_id JOIN departments d ON d.dept_id = b.dept_id
