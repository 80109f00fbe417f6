-- Whole traces whose id ends in 15 hex digits below 0.1 * 2^60.
SELECT * FROM spans
WHERE length(trace_id) >= 15
  AND regexp_full_match(right(trace_id, 15), '[0-9a-fA-F]{15}')
  AND ('0x' || right(trace_id, 15))::BIGINT::DECIMAL(38, 6)
      < (0.1 * 1152921504606846976)::DECIMAL(38, 6)
