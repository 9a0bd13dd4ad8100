WITH sums AS (
    SELECT
        group_id, tax_year,
        arg_max(section_code, (amount, -entity_key)) AS section_code, sum(amount) AS amount
    FROM entity_year_view
    GROUP BY group_id, tax_year
),
logs AS (SELECT *, CASE WHEN amount > 0 THEN ln(amount::DOUBLE) END AS x FROM sums),
centred AS (
    SELECT *, x - median(x) OVER (PARTITION BY section_code, tax_year) AS distance FROM logs
)
SELECT
    group_id, tax_year, section_code, amount,
    count(x) OVER peers AS n_peers,
    CASE WHEN count(x) OVER peers >= 20
         THEN distance / (1.4826 * nullif(median(abs(distance)) OVER peers, 0)) END AS z_peer
FROM centred
WINDOW peers AS (PARTITION BY section_code, tax_year)
