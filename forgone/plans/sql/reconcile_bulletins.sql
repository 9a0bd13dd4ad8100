WITH means AS (
    SELECT
        doc_id, series_year, region_code,
        count(*)::INT AS n_months, avg(index_value) AS bulletin_mean
    FROM series_from_text
    WHERE series_year IS NOT NULL
    GROUP BY ALL
)
SELECT
    means.*, annual_value,
    CASE WHEN n_months <> 12 THEN 'incomplete'
         WHEN annual_value IS NULL THEN 'no_annual'
         WHEN abs(bulletin_mean - annual_value) < 0.0001 THEN 'ok'
         ELSE 'differs' END AS status
FROM means
LEFT JOIN (SELECT * FROM build_macro_tables WHERE series_name = 'prices')
    USING (region_code, series_year)
