SELECT
    series_name, period_code,
    try_cast(left(period_code, 4) AS INT) AS series_year,
    try_cast(right(period_code, 2) AS INT) AS period_no,
    try_cast(value_text AS DOUBLE) AS obs_value
FROM macro_series
WHERE regexp_full_match(period_code, '[0-9]{6}')
    AND regexp_full_match(value_text, '[0-9]+(\.[0-9]+)?')
    AND period_no BETWEEN 1 AND CASE series_name WHEN 'prices' THEN 12 WHEN 'gdp' THEN 4 END
