-- uses: _mailbox_rows
SELECT kind, row_key, supplier_key FROM _mailbox_rows
