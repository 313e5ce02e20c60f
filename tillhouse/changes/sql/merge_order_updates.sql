-- uses: order_versions
SELECT * EXCLUDE (update_id, changed_at, received_at, version), update_id::BIGINT AS last_update_id
FROM order_versions
QUALIFY version = max(version) OVER (PARTITION BY order_id)
