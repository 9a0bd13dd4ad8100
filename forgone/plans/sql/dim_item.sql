WITH items AS (
    SELECT
        row_number() OVER (ORDER BY waiver_kind, benefit, legal_basis, tax) - 1 AS item_key,
        waiver_kind, benefit, tax, legal_basis,
        CASE WHEN starts_with(waiver_kind, 'Declared') THEN 'Declared'
             WHEN starts_with(waiver_kind, 'Import duty') THEN 'Import duty'
             ELSE 'Import contribution' END AS kind_short,
        sum(amount) AS total_amount
    FROM stage_detail
    GROUP BY waiver_kind, benefit, tax, legal_basis
),
subjects AS (
    SELECT
        item_key,
        if(kind_short = 'Declared', 'benefit', 'legal_basis') AS applies_to,
        if(kind_short = 'Declared', benefit, strip_accents(lower(legal_basis))) AS subject
    FROM items
),
matches AS (
    SELECT item_key, arg_min(mechanism, rule_no) AS matched
    FROM subjects JOIN mechanism_rules USING (applies_to)
    WHERE if(match_kind = 'prefix', starts_with(subject, match_text), contains(subject, match_text))
    GROUP BY item_key
)
SELECT
    item_key, waiver_kind, benefit, tax, legal_basis, kind_short,
    coalesce(
        matched, if(kind_short = 'Declared', coalesce(benefit, 'Unknown'), 'Other import basis')
    ) AS mechanism,
    total_amount
FROM items LEFT JOIN matches USING (item_key)
