-- uses: order_versions
SELECT
    earlier.order_status AS from_status,
    later.order_status AS to_status,
    count(*) AS transition_count,
    count(DISTINCT later.order_id) AS order_count,
    count(*) / sum(count(*)) OVER (PARTITION BY earlier.order_status) AS share
FROM order_versions AS earlier
JOIN order_versions AS later ON later.order_id = earlier.order_id AND later.version = earlier.version + 1
WHERE earlier.order_status IS DISTINCT FROM later.order_status
GROUP BY earlier.order_status, later.order_status
