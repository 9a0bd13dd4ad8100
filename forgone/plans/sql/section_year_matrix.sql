WITH cells AS (
    SELECT section_name, tax_year, sum(amount)::DOUBLE * any_value(factor) AS real_amount
    FROM entity_year_view LEFT JOIN coverage_factors USING (tax_year)
    GROUP BY ALL
),
wide AS (
    SELECT
        section_name,
        coalesce(sum(real_amount) FILTER (tax_year = 2015), 0) AS real_2015,
        coalesce(sum(real_amount) FILTER (tax_year = 2016), 0) AS real_2016,
        coalesce(sum(real_amount) FILTER (tax_year = 2017), 0) AS real_2017,
        coalesce(sum(real_amount) FILTER (tax_year = 2018), 0) AS real_2018,
        coalesce(sum(real_amount) FILTER (tax_year = 2019), 0) AS real_2019,
        coalesce(sum(real_amount) FILTER (tax_year = 2020), 0) AS real_2020,
        coalesce(sum(real_amount) FILTER (tax_year = 2021), 0) AS real_2021,
        coalesce(sum(real_amount) FILTER (tax_year = 2022), 0) AS real_2022,
        coalesce(sum(real_amount) FILTER (tax_year = 2023), 0) AS real_2023,
        coalesce(sum(real_amount) FILTER (tax_year = 2024), 0) AS real_2024,
        coalesce(sum(real_amount) FILTER (tax_year BETWEEN 2015 AND 2024), 0) AS real_total
    FROM cells
    GROUP BY section_name
)
SELECT *, real_total / nullif(sum(real_total) OVER (), 0) AS share FROM wide
