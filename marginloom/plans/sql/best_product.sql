-- uses: product_scorecard
SELECT product_id, product_name, contribution_profit, contribution_margin, refund_rate
FROM product_scorecard
ORDER BY contribution_profit DESC, product_id
LIMIT 1
