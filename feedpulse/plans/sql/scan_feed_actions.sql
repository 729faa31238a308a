SELECT timezone('UTC', time) AS time, user_id, action, os, gender, age,
       timezone('UTC', received_at) AS received_at
FROM feed_actions
