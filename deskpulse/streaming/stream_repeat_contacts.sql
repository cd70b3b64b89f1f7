SELECT later.interaction_id, customer_id, issue_type, later.start_time,
       earlier.interaction_id AS earlier_interaction_id, earlier.agent_id AS earlier_agent_id
FROM usable_deliveries later JOIN usable_deliveries earlier USING (customer_id, issue_type)
WHERE later.is_first AND earlier.is_first AND earlier.resolved
  AND epoch_us(later.start_time) - epoch_us(earlier.start_time) BETWEEN 1 AND 86400000000
QUALIFY row_number() OVER (
    PARTITION BY later.interaction_id ORDER BY earlier.start_time DESC, earlier.interaction_id DESC) = 1
