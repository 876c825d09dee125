-- Valid sign-up rows numbered 1..N in load order.
WITH conformed AS (
  SELECT load_seq, source,
         nullif(trim(customer_name), '') AS customer_name,
         nullif(trim(email), '') AS email,
         nullif(trim(city), '') AS city,
         CASE WHEN regexp_matches(trim(registration_date), '^[0-9]{4}-[0-9]{2}-[0-9]{2}$')
              THEN CAST(try_strptime(trim(registration_date), '%Y-%m-%d') AS DATE) END AS registration_date
  FROM customer_intake),
typed AS (
  SELECT *, coalesce(customer_name IS NOT NULL AND length(customer_name) <= 100
                     AND email IS NOT NULL AND length(email) <= 150
                     AND (city IS NULL OR length(city) <= 50)
                     AND registration_date IS NOT NULL, false) AS valid
  FROM conformed)
SELECT load_seq, ROW_NUMBER() OVER (ORDER BY load_seq) AS row_id FROM typed WHERE valid
