-- Earliest and latest invoice time.
SELECT min(invoice_ts) AS earliest_ts, max(invoice_ts) AS latest_ts FROM invoice_lines
