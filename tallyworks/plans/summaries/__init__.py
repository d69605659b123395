"""Count, amount and detail reports over the invoices as stored."""
