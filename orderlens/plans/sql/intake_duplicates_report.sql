-- Valid sign-up rows whose email a customer or an earlier row holds.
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
  FROM conformed),
held AS (SELECT email, MIN(customer_id) AS held_by_customer FROM customers WHERE email IS NOT NULL GROUP BY 1),
firsts AS (SELECT email, MIN(load_seq) AS first_seq FROM typed WHERE valid GROUP BY 1)
SELECT load_seq, email, held_by_customer, CASE WHEN held_by_customer IS NULL THEN first_seq END AS held_by_load_seq
FROM typed JOIN firsts USING (email) LEFT JOIN held USING (email)
WHERE valid AND (held_by_customer IS NOT NULL OR load_seq > first_seq)
