-- uses: overtime_net_hours
SELECT * EXCLUDE (break_hours, net_hours, status)
         REPLACE (strftime(planned_from, '%d.%m.%Y %H:%M') AS planned_from,
                  strftime(planned_to, '%d.%m.%Y %H:%M') AS planned_to,
                  strftime(actual_from, '%d.%m.%Y %H:%M') AS actual_from,
                  strftime(actual_to, '%d.%m.%Y %H:%M') AS actual_to)
FROM overtime_net_hours
