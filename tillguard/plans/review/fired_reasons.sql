-- uses: tripped_rules
SELECT record_id, transaction_id, case_status, if(len(fired) = 0, ['combined_signals'], fired) AS codes
FROM tripped_rules
WHERE prediction = 1
