WITH cells AS (
    SELECT *, ln(amount::DOUBLE) AS r FROM group_year_sums
    WHERE amount > 0
    QUALIFY count(*) OVER (PARTITION BY group_id) >= 4
),
groups_1 AS (SELECT * REPLACE (r - median(r) OVER (PARTITION BY group_id) AS r) FROM cells),
years_1 AS (SELECT * REPLACE (r - median(r) OVER (PARTITION BY tax_year) AS r) FROM groups_1),
groups_2 AS (SELECT * REPLACE (r - median(r) OVER (PARTITION BY group_id) AS r) FROM years_1),
years_2 AS (SELECT * REPLACE (r - median(r) OVER (PARTITION BY tax_year) AS r) FROM groups_2),
groups_3 AS (SELECT * REPLACE (r - median(r) OVER (PARTITION BY group_id) AS r) FROM years_2),
years_3 AS (SELECT * REPLACE (r - median(r) OVER (PARTITION BY tax_year) AS r) FROM groups_3),
groups_4 AS (SELECT * REPLACE (r - median(r) OVER (PARTITION BY group_id) AS r) FROM years_3),
years_4 AS (SELECT * REPLACE (r - median(r) OVER (PARTITION BY tax_year) AS r) FROM groups_4),
groups_5 AS (SELECT * REPLACE (r - median(r) OVER (PARTITION BY group_id) AS r) FROM years_4),
years_5 AS (SELECT * REPLACE (r - median(r) OVER (PARTITION BY tax_year) AS r) FROM groups_5)
SELECT
    group_id, tax_year, amount,
    amount::DOUBLE / exp(r) AS expected_amount,
    exp(r) AS ratio,
    round(exp(r), 6) > 10 OR round(exp(r), 6) < 0.1 AS is_outlier
FROM years_5
