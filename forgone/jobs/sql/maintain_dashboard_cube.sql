-- After restatements, the answer to every combination of filters.
SELECT * FROM cube_answers
