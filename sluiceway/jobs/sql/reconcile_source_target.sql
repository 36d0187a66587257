WITH @reconciled_orders
SELECT * FROM reconciled
