SELECT * FROM cube_answers
WHERE period = 'default' AND coalesce(section_code, state_code, kind_short, theme) IS NULL
