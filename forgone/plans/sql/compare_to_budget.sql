WITH lines AS (
    SELECT
        row_no, trim(line_label, ' ') AS line_label,
        (millions * 1000000)::DECIMAL(30,2) AS spending,
        (SELECT coalesce(sum(amount), 0) FROM stage_totals WHERE tax_year = 2023) AS waiver_amount
    FROM budget_cells
    WHERE sheet_name = 'annual' AND column_head = '2023'
        AND row_no IN (63, 64, 72, 79, 85, 141, 175)
)
SELECT *, waiver_amount::DOUBLE / nullif(spending, 0)::DOUBLE AS ratio, 100 * ratio AS pct
FROM lines
