WITH latest AS (
    SELECT o.*
    FROM flatten_series_json o JOIN series_documents USING (doc_id)
    WHERE o.layout = 'flat' AND o.series_name IN ('prices', 'gdp')
    QUALIFY doc_id = first(doc_id)
        OVER (PARTITION BY o.region_code, o.series_name ORDER BY fetched_at DESC, doc_id DESC)
)
SELECT
    region_code, series_name, left(period_code, 4)::INT AS series_year,
    if(series_name = 'prices', round(avg(obs_value), 6), round(sum(obs_value) * 1e6))
        AS annual_value,
    doc_id
FROM latest
WHERE obs_value IS NOT NULL AND regexp_full_match(period_code, '[0-9]{6}')
GROUP BY region_code, series_name, series_year, doc_id
HAVING count(*) = if(series_name = 'prices', 12, 4)
