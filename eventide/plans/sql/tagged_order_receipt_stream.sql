SELECT 'order' AS source, seq, tx_id, event_time, event_type AS detail FROM order_log
UNION ALL
SELECT 'receipt' AS source, seq, tx_id, event_time, pay_channel AS detail FROM receipt_log
