select line_id, feed, delivery_no, reason from {{feed_lines}} where reason is not null
