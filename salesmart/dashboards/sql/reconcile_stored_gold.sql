-- uses: reconcile_gold
SELECT * FROM reconcile_gold
