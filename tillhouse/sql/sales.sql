-- Delivered orders with a purchase time.
-- uses: timed_orders
SELECT * FROM timed_orders WHERE order_status = 'delivered' AND purchased_at IS NOT NULL
