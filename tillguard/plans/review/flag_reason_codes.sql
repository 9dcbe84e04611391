-- uses: fired_reasons
SELECT record_id, transaction_id, array_to_string(codes[1:4], '; ') AS reason_codes FROM fired_reasons
