-- uses: day_events
SELECT DISTINCT
    order_id, order_date, event_name, event_type,
    coalesce(contains(event_name, 'Deal Days'), false) AS is_deal_days,
    coalesce(contains(event_name, 'Frost Sale'), false) AS is_frost_sale
FROM fact_orders
LEFT JOIN day_events ON date_day = order_date
