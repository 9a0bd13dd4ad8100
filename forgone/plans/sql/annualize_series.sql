WITH counted AS (
    SELECT
        series_name, series_year, count(*) AS n,
        CASE WHEN series_name = 'prices' AND n = 12 THEN round(avg(obs_value), 6)
             WHEN series_name = 'gdp' AND n = 4 THEN round(sum(obs_value) * 1e6) END AS annual_value
    FROM macro_observations
    GROUP BY series_name, series_year
),
expected AS (
    SELECT unnest(['prices', 'gdp']) AS series_name, range::INT AS series_year
    FROM range(2015, 2025)
)
SELECT
    series_name, series_year, coalesce(n, 0)::INT AS n_periods, annual_value,
    series_year BETWEEN 2015 AND 2024 AND annual_value IS NULL AS is_missing
FROM counted FULL JOIN expected USING (series_name, series_year)
