-- uses: _detail
SELECT * EXCLUDE (invoice_id) FROM _detail
