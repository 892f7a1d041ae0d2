-- The two hand-typed times of each overtime request, as typed and as read.
SELECT id, key, free_attributes ->> key AS typed,
       CASE WHEN regexp_full_match(
                typed, ' *\d{4}-\d\d-\d\d([T ]([01]\d|2[0-3]):[0-5]\d(:[0-5]\d(\.\d+)?)?)? *')
            THEN try_cast(trim(typed) AS TIMESTAMP) END AS planned
FROM (SELECT *, unnest(['overtime_from', 'overtime_to']) AS key
      FROM process_executions WHERE process_definition_id = 190)
