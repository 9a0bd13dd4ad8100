WITH annual AS (
    SELECT
        row_no, column_head,
        regexp_replace(split_part(ltrim(line_label, ' '), ' ', 1), '\.$', '') AS word,
        CASE WHEN regexp_full_match(word, '[0-9]+(\.[0-9]+)*') THEN word END AS outline,
        coalesce(millions, 0) AS annual_millions
    FROM budget_cells
    WHERE sheet_name = 'annual'
),
months AS (
    SELECT
        a.row_no, a.column_head,
        count(m.row_no)::INT AS n_months, coalesce(sum(m.millions), 0) AS months_millions
    FROM annual a LEFT JOIN budget_cells m
        ON m.sheet_name = 'monthly' AND m.row_no = a.row_no
        AND starts_with(m.column_head, a.column_head || '-')
    GROUP BY ALL
),
children AS (
    SELECT
        a.row_no, a.column_head,
        count(c.row_no)::INT AS n_children, coalesce(sum(c.annual_millions), 0) AS children_millions
    FROM annual a LEFT JOIN annual c
        ON c.column_head = a.column_head AND starts_with(c.outline, a.outline || '.')
        AND len(string_split(c.outline, '.')) = len(string_split(a.outline, '.')) + 1
    GROUP BY ALL
)
SELECT
    * EXCLUDE (word),
    n_months = 12 AND months_millions = annual_millions AS months_ok,
    CASE WHEN n_children > 0 THEN children_millions = annual_millions END AS children_ok
FROM annual JOIN months USING (row_no, column_head) JOIN children USING (row_no, column_head)
