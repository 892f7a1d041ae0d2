-- uses: real_punches
SELECT request_id, request.person_id, planned_from, planned_to,
       if(count(id) > 0, planned_from, NULL) AS actual_from, max("time") AS actual_to
FROM overtime_requests request
LEFT JOIN (FROM real_punches WHERE type = 'LEAVE' AND "time" <= TIMESTAMP '2026-12-15 12:00') punch
    ON punch.person_id = request.person_id
    AND planned_from < least("time", planned_to) AND "time"::DATE <= planned_to::DATE
GROUP BY 1, 2, 3, 4
