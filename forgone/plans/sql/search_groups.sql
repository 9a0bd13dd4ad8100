WITH texts AS (SELECT unnest(['quimica', 'METÁL', '4071', 'zzzz']) AS search_text),
fields AS (
    SELECT *, unnest([group_id, group_name, sector, activity]) AS field FROM group_sector_profile
)
SELECT DISTINCT search_text, group_id, group_name, sector, activity, total_amount
FROM fields JOIN texts ON contains(strip_accents(lower(field)), strip_accents(lower(search_text)))
