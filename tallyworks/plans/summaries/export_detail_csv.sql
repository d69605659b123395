-- uses: invoice_detail
SELECT * FROM invoice_detail
