-- uses: review_call_outcomes
SELECT line_id, verdict, check_id, event_id FROM review_call_outcomes
