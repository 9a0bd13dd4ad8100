SELECT
    first_file_name, first_record_no, file_year, coalesce(entity_id, '') AS entity_id,
    count(*) AS n_repeats, sum(amount) AS excess_amount
FROM duplicate_rows
GROUP BY ALL
