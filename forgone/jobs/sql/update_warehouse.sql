-- After restatements, the rows of the yearly marts.
WITH marts AS (
    SELECT 'mart_year' AS mart, * FROM mart_year
    UNION ALL BY NAME
    SELECT 'mart_section_year' AS mart, section_code AS label, * FROM mart_section_year
    UNION ALL BY NAME
    SELECT 'mart_state_year' AS mart, state_code AS label, * FROM mart_state_year
    UNION ALL BY NAME
    SELECT 'mart_mechanism_year' AS mart, mechanism AS label, * FROM mart_mechanism_year
    UNION ALL BY NAME
    SELECT 'mart_group_year' AS mart, group_id AS label, * FROM mart_group_year
)
SELECT mart, coalesce(label, '') AS label, tax_year, amount, n_groups, rank_year FROM marts
