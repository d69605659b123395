-- uses: _detail
SELECT invoice_id, row_number() OVER (ORDER BY amount DESC NULLS LAST, invoice_id) AS sort_no,
       count(*) OVER () AS hit_count, * EXCLUDE (invoice_id)
FROM _detail
WHERE contains(lower(concat_ws('|', vendor_name, reference, document_number, supplier_number)), 'café')
QUALIFY sort_no BETWEEN 26 AND 50
