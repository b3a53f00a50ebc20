-- uses: catalogued_lines
SELECT
    *,
    CASE fee_type
        WHEN 'referral_fee' THEN if(product_id = 'PR0001', 0.17, 0.15)
        WHEN 'other_marketplace_fee' THEN 0.012
        ELSE 0.0
    END AS share_of_net,
    CASE fee_type
        WHEN 'fulfillment_fee' THEN if(product_id = 'PR0001', 6.40, if(category = 'Accessories', 5.10, 4.25))
        WHEN 'storage_fee' THEN if(quarter(order_date) = 4, 0.85, 0.38)
        ELSE 0.0
    END AS per_unit
FROM (
    SELECT *, unnest(['referral_fee', 'fulfillment_fee', 'storage_fee', 'other_marketplace_fee']) AS fee_type
    FROM catalogued_lines
)
