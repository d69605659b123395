-- uses: filter_facets
WITH figures AS (
    SELECT count(*) AS row_count, coalesce(sum(amount), 0)::DECIMAL(28, 2) AS amount_total,
           count(*) FILTER (concat(reference, document_number) = '') AS missing_ids,
           count(*) FILTER (concat(team_member) = '') AS unassigned_rows,
           count(*) FILTER (concat(country) = '') AS unknown_country_rows,
           (SELECT count(*) FROM filter_facets WHERE facet = 'country') AS country_facets,
           (SELECT count(*) FROM filter_facets WHERE facet = 'document_type') AS doc_type_facets
    FROM invoices
)
SELECT *, if(least(row_count, country_facets, doc_type_facets) > 0 AND missing_ids = 0, 'GREEN', 'RED') AS status
FROM figures
