WITH logs AS (
    SELECT *, CASE WHEN amount > 0 THEN ln(amount::DOUBLE) END AS x FROM group_year_sums
),
centred AS (SELECT *, x - median(x) OVER (PARTITION BY group_id) AS distance FROM logs)
SELECT
    group_id, tax_year, amount,
    nullif(count(x) OVER history, 0)::INT AS n_years,
    CASE WHEN count(x) OVER history >= 4
         THEN distance / (1.4826 * nullif(median(abs(distance)) OVER history, 0)) END AS z_history
FROM centred
WINDOW history AS (PARTITION BY group_id)
