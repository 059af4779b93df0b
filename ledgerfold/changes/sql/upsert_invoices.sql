SELECT * FROM ${current_invoices}
