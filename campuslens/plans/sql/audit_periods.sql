-- Month ends loaded by the drop measures.
SELECT DISTINCT prev_month_end FROM @{monthly_drops} ORDER BY prev_month_end NULLS LAST
