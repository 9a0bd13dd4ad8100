SELECT tax_year, item_key, section_code, state_code, units AS amount
FROM rounded_cells
WHERE grain = 'cube'
