SELECT * FROM search_groups
