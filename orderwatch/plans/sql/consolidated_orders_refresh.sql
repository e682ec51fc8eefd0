-- Clean orders from the feed, landed files and corrections, with the source of their values.
SELECT c.* EXCLUDE (ingest_seq), o.source FROM clean_consolidated c JOIN consolidated_orders o ON o.order_id = c.order_id
