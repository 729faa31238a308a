SELECT timezone('UTC', time) AS time, user_id, receiver_id,
       timezone('UTC', received_at) AS received_at
FROM message_actions
