WITH priced AS (
    SELECT * FROM stage_totals JOIN coverage_factors USING (tax_year) WHERE factor IS NOT NULL
),
yearly AS (SELECT legal_name, tax_year, factor, sum(amount) AS amount FROM priced GROUP BY ALL),
bearers AS (SELECT legal_name, count(DISTINCT entity_id) AS n_entities FROM priced GROUP BY ALL),
names AS (
    SELECT legal_name, n_entities, sum(amount::DOUBLE * factor ORDER BY tax_year) AS real_amount
    FROM yearly JOIN bearers USING (legal_name)
    GROUP BY ALL
),
ranked AS (
    SELECT row_number() OVER (ORDER BY real_amount DESC, legal_name) AS fiscal_rank, * FROM names
)
SELECT row_number() OVER (ORDER BY fiscal_rank)::INT AS line_no, ranked.*
FROM ranked JOIN match_name_patterns USING (legal_name)
WHERE NOT is_excluded
QUALIFY line_no <= 20
