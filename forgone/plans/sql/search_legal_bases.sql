WITH texts AS (SELECT unnest(['ZORVAÇÃO', 'art. 9º', '75%', '']) AS search_text),
bases AS (
    SELECT
        coalesce(legal_basis, 'Unknown') AS legal_basis, sum(amount) AS amount,
        count(DISTINCT entity_key) AS n_entities,
        min(tax_year) AS first_year, max(tax_year) AS last_year
    FROM item_year_view
    GROUP BY ALL
)
SELECT search_text, bases.*
FROM bases JOIN texts
    ON contains(strip_accents(lower(legal_basis)), strip_accents(lower(search_text)))
