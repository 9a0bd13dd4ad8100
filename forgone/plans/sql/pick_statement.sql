WITH columns_chosen AS (
    SELECT ticker, coalesce(
        min(column_no) FILTER (year(period_end) = 2023),
        min(column_no) FILTER (year(period_end) = 2022),
        min(column_no)
    ) AS column_no
    FROM unpivot_statements
    GROUP BY ticker
),
figures AS (
    SELECT
        ticker, period_end,
        first(cell_value ORDER BY metric_no) FILTER (metric = 'EBITDA') AS plain,
        first(cell_value ORDER BY metric_no) FILTER (metric = 'Normalized EBITDA') AS normalized,
        first(cell_value ORDER BY metric_no) FILTER (metric = 'Total Revenue') AS revenue
    FROM unpivot_statements JOIN columns_chosen USING (ticker, column_no)
    GROUP BY ALL
)
SELECT
    ticker, period_end,
    CASE year(period_end) WHEN 2023 THEN 'target' WHEN 2022 THEN 'prior' ELSE 'first' END AS choice,
    coalesce(plain, normalized) AS ebitda,
    CASE WHEN plain IS NOT NULL THEN 'EBITDA'
         WHEN normalized IS NOT NULL THEN 'Normalized EBITDA' END AS ebitda_metric,
    revenue
FROM figures
