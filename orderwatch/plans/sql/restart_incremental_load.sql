-- The stored raw table after the last batch: every order_feed row, unchanged.
SELECT * FROM order_feed
