WITH expected AS (
    SELECT DISTINCT region_code, unnest(['prices', 'gdp']) AS expected_series
    FROM series_documents
    WHERE layout = 'flat' AND series_name IN ('prices', 'gdp')
)
SELECT region_code, expected_series AS series_name, unnest(range(2015, 2025))::INT AS series_year
FROM expected
EXCEPT
SELECT region_code, series_name, series_year FROM build_macro_tables
