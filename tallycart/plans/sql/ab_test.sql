SELECT *
FROM ab_tests
WHERE experiment_id = 'free_shipping_banner'
