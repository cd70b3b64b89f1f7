WITH delays AS (
    SELECT interaction_id IN (SELECT interaction_id FROM kept_interactions) AS already_stored,
           epoch_us(earliest.ingested_at) - epoch_us(latest.end_time) AS until_landed,
           epoch_us(latest.ingested_at) - epoch_us(latest.end_time) AS until_final,
           unnest([1, 5, 15, 60, 120, 360, 1440, 10080, 43200]) AS wait_minutes
    FROM usable_deliveries earliest JOIN usable_deliveries latest USING (interaction_id)
    WHERE earliest.is_first AND latest.is_last AND latest.end_time IS NOT NULL
)
SELECT already_stored, wait_minutes, count(*) AS num_interactions,
       count(*) FILTER (until_landed <= CAST(wait_minutes AS BIGINT) * 60000000) / count(*) AS share_landed,
       count(*) FILTER (until_final <= CAST(wait_minutes AS BIGINT) * 60000000) / count(*) AS share_final
FROM delays
GROUP BY already_stored, wait_minutes
