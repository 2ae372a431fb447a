SELECT batch_id, line_no, 9999 + row_number() OVER (ORDER BY batch_id, line_no) AS appointment_id
FROM appointment_batches
GROUP BY batch_id, line_no
