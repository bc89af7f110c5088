SELECT variant, customer_id, converted, event_date
FROM ab_events
WHERE experiment_id = 'free_shipping_banner'
