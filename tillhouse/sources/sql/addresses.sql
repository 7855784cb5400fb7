SELECT a.address_id, user_id, a.* EXCLUDE (address_id)
FROM (SELECT user_id, unnest(users.addresses) AS a FROM users)
WHERE a IS NOT NULL
