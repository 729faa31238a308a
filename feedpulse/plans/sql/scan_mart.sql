SELECT event_date, dimension, dimension_value, views, likes,
       messages_received, messages_sent, users_received, users_sent
FROM summarized_metrics
