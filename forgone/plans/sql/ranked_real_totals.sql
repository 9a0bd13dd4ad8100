-- The valid groups in order of their real totals.
SELECT *, row_number() OVER (ORDER BY real_amount DESC, group_id) AS place
FROM group_real_totals
WHERE group_id <> 'invalid'
