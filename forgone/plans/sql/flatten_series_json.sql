WITH documents AS (
    SELECT *, CASE WHEN json_valid(body_text) THEN body_text::JSON END AS body
    FROM series_documents
),
elements AS (
    SELECT *, unnest(json_extract(body, '$[*]')[2:]) AS element
    FROM documents
    WHERE layout = 'flat' AND list_distinct(json_type(body, '$[*]')) = ['OBJECT']
),
maps AS (
    SELECT *, unnest(json_extract(body, '$[*].resultados[*].series[*].serie')) AS serie
    FROM documents
    WHERE layout = 'nested'
),
entries AS (
    SELECT
        doc_id, region_code, series_name, layout,
        element ->> 'D3C' AS period_code, element ->> 'V' AS value_text
    FROM elements
    UNION ALL
    SELECT
        doc_id, region_code, series_name, layout,
        unnest(json_keys(serie)), unnest(json_extract_string(serie, '$.*'))
    FROM maps
)
SELECT
    *,
    CASE WHEN regexp_full_match(value_text, '-?[0-9]+(\.[0-9]+)?') THEN value_text::DOUBLE END
        AS obs_value
FROM entries
