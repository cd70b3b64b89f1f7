WITH flagged AS (
    SELECT *, row_number() OVER w AS step,
           coalesce(epoch_us(start_time) - epoch_us(lag(start_time) OVER w) <= 5000000, false) AS is_repeat
    FROM facts WHERE customer_id IS NOT NULL AND start_time IS NOT NULL
    WINDOW w AS (PARTITION BY agent_id, customer_id ORDER BY start_time, interaction_id)
),
numbered AS (
    SELECT *, count(*) FILTER (NOT is_repeat) OVER (PARTITION BY agent_id, customer_id ORDER BY step) AS contact_no
    FROM flagged
)
SELECT interaction_id, arg_min(interaction_id, step) OVER contact AS original_id, agent_id, customer_id,
       count(*) OVER contact AS times_logged
FROM numbered
WINDOW contact AS (PARTITION BY agent_id, customer_id, contact_no)
QUALIFY is_repeat
