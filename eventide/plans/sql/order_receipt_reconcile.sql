WITH p AS (SELECT order_id, tx_id, seq AS pay_seq, event_time AS pay_time,
                  row_number() OVER (PARTITION BY tx_id ORDER BY seq) AS k
           FROM order_log WHERE event_type = 'pay' AND tx_id IS NOT NULL AND tx_id <> ''),
r AS (SELECT tx_id, seq AS receipt_seq, event_time AS receipt_time, pay_channel,
             row_number() OVER (PARTITION BY tx_id ORDER BY seq) AS k
      FROM receipt_log WHERE tx_id IS NOT NULL AND tx_id <> '')
SELECT order_id, tx_id, pay_seq, receipt_seq, pay_time, receipt_time, pay_channel FROM p JOIN r USING (tx_id, k)
