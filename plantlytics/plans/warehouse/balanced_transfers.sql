-- uses: transfer_groups
SELECT * EXCLUDE (position_count, net_quantity, verdict)
FROM transfer_groups
WHERE verdict = 'BALANCED'
