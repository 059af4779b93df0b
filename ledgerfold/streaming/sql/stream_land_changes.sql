SELECT DISTINCT invoice_changes.* EXCLUDE (received_at), tier,
       (received_at::DATE - changed_at::DATE)::INTEGER AS days_late
FROM invoice_changes LEFT JOIN ${smallest_tiers} USING (counter_party)
