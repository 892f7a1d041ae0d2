-- uses: overtime_requests
SELECT this.request_id, person_id, this.planned_from, this.planned_to,
       count(*) AS overlap_count, min(other.request_id) AS first_other_id
FROM overtime_requests this JOIN overtime_requests other USING (person_id)
WHERE this.request_id <> other.request_id
  AND this.planned_from < this.planned_to AND other.planned_from < other.planned_to
  AND this.planned_from < other.planned_to AND other.planned_from < this.planned_to
GROUP BY ALL
