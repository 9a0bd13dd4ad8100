WITH documents AS (
    SELECT
        *,
        CASE WHEN json_valid(body_text) THEN body_text::JSON END AS body,
        body -> '$[0].resultados[0].series' AS series,
        json_keys(series, '$[0].serie') AS periods,
        json_extract_string(series, '$[0].serie.*')[1] AS value_text
    FROM series_documents
    WHERE layout = 'nested'
),
judged AS (
    SELECT
        *,
        CASE WHEN (json_array_length(body) = 1 AND (body ->> '$[0].id') = '2266'
                   AND json_array_length(series) = 1 AND len(periods) = 1
                   AND (series ->> '$[0].localidade.id') = region_code) IS NOT TRUE THEN 'bad_shape'
             WHEN NOT regexp_full_match(periods[1], '[0-9]{4}(0[1-9]|1[0-2])')
                  OR periods[1] > '202609' THEN 'bad_period'
             WHEN (regexp_full_match(value_text, '[0-9]+(\.[0-9]+)?')
                   AND try_cast(value_text AS DOUBLE) > 0) IS NOT TRUE THEN 'bad_value'
             ELSE 'ok' END AS status,
        if(status = 'ok', left(periods[1], 4) || '-' || right(periods[1], 2), NULL) AS base_month
    FROM documents
)
SELECT
    doc_id, region_code, status, base_month,
    if(status = 'ok', value_text::DOUBLE, NULL) AS base_index,
    sha256(body_text) AS sha256,
    status = 'ok' AND row_number() OVER (
        PARTITION BY region_code ORDER BY base_month DESC NULLS LAST, fetched_at DESC, doc_id DESC
    ) = 1 AS is_current
FROM judged
