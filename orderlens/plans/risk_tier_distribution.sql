SELECT stockout_risk_tier, count(*) AS order_count FROM fact WHERE stockout_risk_tier IS NOT NULL GROUP BY 1 ORDER BY 1
