WITH spellings (column_name, spelling, row_count) AS (
    SELECT 'resolution', resolution, count(*) FROM interactions GROUP BY ALL
    UNION ALL
    SELECT 'issue_type', issue_type, count(*) FROM interactions GROUP BY ALL
    UNION ALL
    SELECT 'team', team, count(*) FROM agents GROUP BY ALL
)
SELECT column_name, spelling,
       first_value(spelling) OVER (label ORDER BY row_count DESC, spelling) AS usual_spelling, row_count
FROM spellings WHERE spelling IS NOT NULL
WINDOW label AS (PARTITION BY column_name, translate(trim(spelling, ' ' || chr(9) || chr(160)),
                                                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'))
QUALIFY count(*) OVER label > 1
