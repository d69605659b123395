"""Plans for importing invoices into the warehouse and auditing the results."""
