WITH years AS (SELECT entity_id, tax_year, sum(amount) AS amount FROM stage_totals GROUP BY ALL),
profiles AS (
    SELECT years.entity_id, years.tax_year, years.amount, {
        'legal_name': arg_max(legal_name, (t.tax_year, legal_name)),
        'trade_name': arg_max(trade_name, (t.tax_year, trade_name)),
        'industry_code': arg_max(industry_code, (t.tax_year, industry_code)),
        'city': arg_max(city, (t.tax_year, city)),
        'state_code': arg_max(state_code, (t.tax_year, state_code))
    } AS profile
    FROM years JOIN stage_totals t ON t.entity_id = years.entity_id AND t.tax_year <= years.tax_year
    GROUP BY 1, 2, 3
),
starts AS (
    SELECT entity_id, tax_year AS valid_from, profile FROM profiles
    QUALIFY profile IS DISTINCT FROM lag(profile) OVER (PARTITION BY entity_id ORDER BY tax_year)
),
versions AS (
    SELECT *, row_number() OVER later AS version_no, lead(valid_from) OVER later - 1 AS valid_to
    FROM starts WINDOW later AS (PARTITION BY entity_id ORDER BY valid_from)
)
SELECT
    entity_id, version_no, profile.legal_name, profile.trade_name, profile.industry_code,
    profile.city, profile.state_code, valid_from, valid_to,
    count(*) AS n_years, sum(amount) AS amount
FROM versions JOIN years USING (entity_id)
WHERE tax_year BETWEEN valid_from AND coalesce(valid_to, tax_year)
GROUP BY ALL
