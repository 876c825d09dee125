-- Sign-up rows conformed, accepted when valid with a new email, keyed after the largest customer id.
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
firsts AS (
  SELECT email, MIN(load_seq) AS load_seq FROM typed WHERE valid GROUP BY email),
winners AS (
  SELECT load_seq FROM firsts
  WHERE email NOT IN (SELECT email FROM customers WHERE email IS NOT NULL)),
decided AS (
  SELECT t.*, t.load_seq IN (SELECT load_seq FROM winners) AS accepted FROM typed t),
m AS (SELECT coalesce(MAX(customer_id), 0) AS m FROM customers)
SELECT d.load_seq,
       CASE WHEN d.accepted THEN (SELECT m FROM m)
            + ROW_NUMBER() OVER (PARTITION BY d.accepted ORDER BY d.load_seq) END AS customer_id,
       d.customer_name, d.email, d.city, d.registration_date, d.accepted
FROM decided d
