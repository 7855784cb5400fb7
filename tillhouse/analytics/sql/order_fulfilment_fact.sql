WITH milestones AS (
    SELECT order_id, status, ordered_at,
           (SELECT min(p.created_at) FROM payments p
            WHERE p.order_id = o.order_id AND p.status = 'captured') AS paid_at,
           min(s.shipped_at) AS shipped_at,
           if(bool_and(s.delivered_at IS NOT NULL), max(s.delivered_at), NULL) AS delivered_at,
           (SELECT min(changed_at) FROM order_status_history h
            WHERE h.order_id = o.order_id AND h.status = 'cancelled') AS cancelled_at,
           count(shipment_id) AS parcel_count
    FROM shop_orders o LEFT JOIN shipments s USING (order_id)
    GROUP BY o.order_id, status, ordered_at
)
SELECT *,
       floor((epoch_us(paid_at) - epoch_us(ordered_at)) * 0.000001)::BIGINT AS seconds_to_pay,
       floor((epoch_us(shipped_at) - epoch_us(ordered_at)) * 0.000001)::BIGINT AS seconds_to_ship,
       floor((epoch_us(delivered_at) - epoch_us(ordered_at)) * 0.000001)::BIGINT
           AS seconds_to_deliver
FROM milestones
