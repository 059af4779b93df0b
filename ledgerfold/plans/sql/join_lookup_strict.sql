SELECT * FROM ${listed_invoices}
