-- Line status requests: unknown lines and statuses outside pending, preparing, ready refused.
SELECT a.request_id, a.item_id, lower(trim(a.status)) AS status,
       CASE WHEN a.item_id IS NULL OR a.item_id NOT IN (SELECT id FROM pos_order_lines) THEN 'unknown_line'
            WHEN coalesce(lower(trim(a.status)) NOT IN ('pending', 'preparing', 'ready'), true) THEN 'bad_status'
       END AS reject_reason
FROM order_actions a
WHERE lower(trim(a.action)) = 'item_status'
