SELECT firstname AS first_name, lastname AS last_name,
       coalesce(job.name ->> 'cs', job.name_in_contract) AS "position", job.wage AS base_wage,
       coalesce(job.wage_variable_component1, 0) AS variable_1,
       coalesce(job.wage_variable_component2, 0) AS variable_2,
       (base_wage + variable_1 + variable_2)::DECIMAL(21, 4) AS total_pay, contract.valid_from
FROM people, unnest(contracts) AS held(contract), unnest(contract.job_positions) AS listed(job)
WHERE NOT contract.deleted AND job IS NOT NULL
  AND coalesce(contract.valid_to, 'infinity') >= DATE '2026-12-15'
