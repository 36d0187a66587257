WITH @reconciled_orders
SELECT outcome, count(*) AS key_count FROM reconciled GROUP BY outcome
