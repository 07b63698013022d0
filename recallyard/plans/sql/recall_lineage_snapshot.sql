-- uses: recall_lineage_report
SELECT *, TIMESTAMP '2025-07-01' AS refreshed_at FROM recall_lineage_report
