-- uses: stage_orders
SELECT * FROM stage_orders WHERE order_status != 'canceled'
