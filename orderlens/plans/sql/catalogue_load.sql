-- Parts with the catalogue's columns, what is wrong with them, and new keys for the others.
WITH conformed AS (
  SELECT p_partkey, nullif(trim(p_name), '') AS product_name, nullif(trim(p_type), '') AS category,
         CASE WHEN NOT isnan(p_retailprice) THEN round(try_cast(p_retailprice::VARCHAR AS DECIMAL(38, 20)), 2) END AS price,
         p_retailprice IS NULL OR isnan(p_retailprice) AS missing, p_retailprice < 0 AS negative
  FROM part),
checked AS (
  SELECT *, NOT missing AND coalesce(abs(price) >= 100000000, true) AS overflow,
         [x FOR x IN [
           CASE WHEN length(category) > 50 THEN 'long_category' END, CASE WHEN length(product_name) > 150 THEN 'long_name' END,
           CASE WHEN category IS NULL THEN 'missing_category' END, CASE WHEN product_name IS NULL THEN 'missing_name' END,
           CASE WHEN missing THEN 'missing_price' END, CASE WHEN coalesce(price <= 0, negative) THEN 'price_not_positive' END,
           CASE WHEN overflow THEN 'price_overflow' END] IF x IS NOT NULL] AS problems
  FROM conformed)
SELECT p_partkey, CASE WHEN len(problems) = 0 THEN (SELECT coalesce(max(product_id), 0) FROM products)
         + row_number() OVER (PARTITION BY len(problems) = 0 ORDER BY p_partkey) END AS product_id,
       product_name, category, CASE WHEN NOT overflow THEN price END::DECIMAL(10, 2) AS unit_price, problems
FROM checked
