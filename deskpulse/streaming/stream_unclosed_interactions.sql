SELECT interaction_id, agent_id, ingested_at AS opened_at, ingested_at + INTERVAL 30 MINUTES AS deadline
FROM usable_deliveries opening
WHERE is_first AND end_time IS NULL
  AND deadline < (SELECT max(ingested_at) FROM interaction_feed)
  AND NOT EXISTS (SELECT 1 FROM usable_deliveries closing
                  WHERE closing.interaction_id = opening.interaction_id AND closing.end_time IS NOT NULL
                    AND closing.ingested_at <= opening.ingested_at + INTERVAL 30 MINUTES)
