WITH
-- include tables
SELECT request_id, file_name, account_id, run_no, url,
       epoch_us(modified_at) - epoch_us(clicked_at) AS delay_micros, size_bytes
FROM requests JOIN entries USING (account_id, run_no)
WHERE phase = 'after' AND NOT is_hidden AND modified_at BETWEEN clicked_at AND checked_at
