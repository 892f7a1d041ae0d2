SELECT id AS carried_by, trim(entry.serial_number, ' ') AS serial
FROM (SELECT id, unnest(serial_numbers) AS entry FROM batches)
WHERE serial <> ''
