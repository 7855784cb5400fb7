WITH RECURSIVE contacts AS (
    SELECT user_id, 'e-mail ' || lower(trim(email, ' ')) AS contact
    FROM users WHERE contains(email, '@')
    UNION ALL
    SELECT user_id, 'phone ' || regexp_replace(phone, '[^0-9]', '', 'g')
    FROM users WHERE length(regexp_replace(phone, '[^0-9]', '', 'g')) >= 7
),
reachable AS (
    SELECT user_id, user_id AS other_id FROM users
    UNION
    SELECT r.user_id, b.user_id
    FROM reachable r JOIN contacts a ON a.user_id = r.other_id JOIN contacts b USING (contact)
)
SELECT user_id AS customer_key, min(other_id) AS master_customer_key, count(*) AS cluster_size
FROM reachable
GROUP BY user_id
