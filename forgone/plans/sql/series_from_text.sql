WITH lines AS (
    SELECT
        doc_id, region_code, unnest(string_split(body_text, chr(10))) AS line,
        generate_subscripts(string_split(body_text, chr(10)), 1)::INT AS line_no
    FROM series_documents
    WHERE layout = 'bulletin'
),
parsed AS (
    SELECT
        *,
        regexp_extract(
            line, '^[ \t\r]*(?:([0-9]{4})[ \t\r]+)?([A-Z]{3})[ \t\r]+([0-9]+,[0-9]+)',
            ['year', 'month', 'level']
        ) AS found,
        list_position(
            ['JAN', 'FEV', 'MAR', 'ABR', 'MAI', 'JUN', 'JUL', 'AGO', 'SET', 'OUT', 'NOV', 'DEZ'],
            found['month']
        ) AS month_no
    FROM lines
),
dated AS (
    SELECT
        doc_id, line_no, region_code,
        last_value(try_cast(found['year'] AS INT) IGNORE NULLS)
            OVER (PARTITION BY doc_id ORDER BY line_no) AS series_year,
        month_no, replace(found['level'], ',', '.')::DOUBLE AS index_value
    FROM parsed
    WHERE month_no IS NOT NULL
)
SELECT
    *,
    series_year IS NOT NULL AND count(*) OVER (PARTITION BY doc_id, series_year) = 12 AS is_complete
FROM dated
