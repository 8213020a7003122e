-- Enriched users conformed to the users table columns.
WITH enriched AS (SELECT u.user_id, u.user_name, d.dept_name, CAST(epoch_ms(u.create_date) AS DATE) AS create_date
FROM app_users u JOIN user_depts b ON b.user_id = u.user_id JOIN departments d ON d.dept_id = b.dept_id)
SELECT create_date, dept_name, user_id AS "USER_ID", user_name, CAST(NULL AS VARCHAR) AS note FROM enriched
