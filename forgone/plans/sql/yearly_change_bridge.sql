WITH present AS (
    SELECT *, tax_year = min(tax_year) OVER (PARTITION BY group_id) AS is_first
    FROM group_year_sums
),
shifted AS (SELECT group_id, tax_year + 1 AS tax_year, amount AS earlier FROM group_year_sums)
SELECT
    tax_year,
    CASE WHEN amount IS NULL THEN 'departed'
         WHEN earlier IS NOT NULL THEN 'continuing'
         WHEN is_first THEN 'debut'
         ELSE 'returning' END AS movement,
    count(*) AS n_groups,
    sum(coalesce(amount, 0)) AS amount,
    sum(coalesce(earlier, 0)) AS prior_amount,
    sum(coalesce(amount, 0) - coalesce(earlier, 0)) AS delta
FROM present FULL JOIN shifted USING (group_id, tax_year)
WHERE tax_year IN (SELECT tax_year FROM group_year_sums)
    AND tax_year > (SELECT min(tax_year) FROM group_year_sums)
GROUP BY 1, 2
