-- uses: stream_line_ledger, item_charges_once, daily_business_metrics
WITH lines AS (
    SELECT * FROM stream_line_ledger WHERE has_order
), charges AS (
    SELECT *, date_trunc('month', booked_on) <> date_trunc('month', order_date) AS is_moved
    FROM item_charges_once
    LEFT JOIN lines USING (order_item_id)
), ads AS (
    SELECT date_day, ad_spend, date_day IN (SELECT order_date FROM lines) AS has_lines FROM fact_ad_performance
), postings (day, account, amount) AS (
    SELECT date_day, 'reported', contribution_profit FROM daily_business_metrics
    UNION ALL SELECT order_date, 'without copies', profit_before_ads FROM lines
    UNION ALL SELECT date_day, 'without copies', -ad_spend FROM ads WHERE has_lines
    UNION ALL SELECT order_date, 'out', amount FROM charges WHERE is_moved
    UNION ALL SELECT booked_on, 'in', amount FROM charges WHERE is_moved
    UNION ALL SELECT booked_on, 'unlinked', amount FROM charges WHERE order_date IS NULL
    UNION ALL SELECT date_day, 'idle', ad_spend FROM ads WHERE NOT has_lines
    UNION ALL SELECT order_date, 'booked', net_revenue + refunds FROM lines
    UNION ALL SELECT booked_on, 'booked', -amount FROM charges
    UNION ALL SELECT date_day, 'booked', -ad_spend FROM ads
)
SELECT
    date_trunc('month', day)::DATE AS month,
    sum(if(account = 'reported', amount, 0)) AS reported_profit,
    sum(if(account = 'without copies', amount, 0)) - reported_profit AS copies_effect,
    sum(if(account = 'out', amount, 0)) AS charges_moved_out,
    sum(if(account = 'in', amount, 0)) AS charges_moved_in,
    sum(if(account = 'unlinked', amount, 0)) AS unlinked_charges,
    sum(if(account = 'idle', amount, 0)) AS idle_ad_spend,
    sum(if(account = 'booked', amount, 0)) AS booked_profit
FROM postings
GROUP BY 1
