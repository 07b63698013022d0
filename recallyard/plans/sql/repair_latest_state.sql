-- uses: counting_changes
SELECT *
FROM counting_changes
QUALIFY last_modified_date = max(last_modified_date) OVER (PARTITION BY repair_order_id)
