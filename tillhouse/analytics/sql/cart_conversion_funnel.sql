SELECT date_trunc('month', timezone('UTC', created_at))::DATE AS cart_month,
       user_id IS NULL AS is_guest, count(*) AS cart_count, count(units) AS filled_carts,
       count(units) FILTER (status = 'converted') AS converted_carts,
       count(units) FILTER (status = 'abandoned') AS abandoned_carts,
       coalesce(sum(units) FILTER (status = 'abandoned'), 0)::BIGINT AS abandoned_units,
       converted_carts / nullif(converted_carts + abandoned_carts, 0) AS conversion_rate
FROM (
    SELECT *, (SELECT sum(qty) FROM cart_items i WHERE i.cart_id = c.cart_id AND qty > 0) AS units
    FROM carts c
)
GROUP BY cart_month, is_guest
