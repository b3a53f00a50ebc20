WITH lines AS (
    SELECT order_item_id, order_date, item.net_revenue_before_refunds AS sold_for
    FROM fact_order_items AS item
    JOIN fact_orders USING (order_id)
), postings AS (
    SELECT order_date AS date_day, order_date AS booked_on, sold_for AS net, sold_for AS profit FROM lines
    UNION ALL
    SELECT order_date, refund_date, -refund_amount, -refund_amount FROM lines JOIN fact_refunds USING (order_item_id)
    UNION ALL
    SELECT order_date, fee_date, 0, -fee_amount FROM lines JOIN fact_amazon_fees USING (order_item_id)
    UNION ALL
    SELECT order_date, cogs_date, 0, -cogs_amount FROM lines JOIN fact_cogs USING (order_item_id)
    UNION ALL
    SELECT date_day, date_day, 0, -ad_spend FROM fact_ad_performance SEMI JOIN lines ON order_date = date_day
), books AS (
    SELECT delivery, date_day, sum(net) AS net_revenue, sum(profit) AS contribution_profit
    FROM (VALUES (1, DATE '2025-10-31'), (2, DATE '2025-11-30'), (3, DATE '9999-12-31')) AS closes(delivery, through)
    JOIN postings ON greatest(date_day, booked_on) <= through
    GROUP BY delivery, date_day
)
SELECT
    this.delivery, this.date_day,
    if(earlier.date_day IS NULL, 'inserted', 'restated') AS action,
    this.net_revenue, this.contribution_profit
FROM books AS this
LEFT JOIN books AS earlier ON earlier.date_day = this.date_day AND earlier.delivery = this.delivery - 1
WHERE this.net_revenue IS DISTINCT FROM earlier.net_revenue
    OR this.contribution_profit IS DISTINCT FROM earlier.contribution_profit
