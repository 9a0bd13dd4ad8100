WITH codes AS (
    SELECT
        industry_code,
        coalesce(min(nullif(industry_desc, 'Unknown')), 'Unknown') AS industry_desc,
        left(industry_code, 2) AS division,
        sum(amount) AS total_amount
    FROM stage_totals
    GROUP BY industry_code
),
sections(letter, low, high) AS (VALUES
    ('A', '01', '03'), ('B', '05', '09'), ('C', '10', '33'), ('D', '35', '35'), ('E', '36', '39'),
    ('F', '41', '43'), ('G', '45', '47'), ('H', '49', '53'), ('I', '55', '56'), ('J', '58', '63'),
    ('K', '64', '66'), ('L', '68', '68'), ('M', '69', '75'), ('N', '77', '82'), ('O', '84', '84'),
    ('P', '85', '85'), ('Q', '86', '88'), ('R', '90', '93'), ('S', '94', '96'), ('T', '97', '97'),
    ('U', '99', '99')
)
SELECT
    industry_code, industry_desc, division,
    coalesce(letter, 'Z') AS section_code,
    coalesce(map_value, 'Unknown') AS section_name,
    total_amount
FROM codes
LEFT JOIN sections ON division BETWEEN low AND high
LEFT JOIN label_maps ON map_name = 'section_name' AND map_key = coalesce(letter, 'Z')
