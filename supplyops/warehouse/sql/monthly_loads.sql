-- The three loads of an incremental fact, and the time before which rows must have landed for each.
FROM (VALUES (1, TIMESTAMP '2024-05-01 03:00:00'), (2, TIMESTAMP '2024-06-01 03:00:00'), (3, TIMESTAMP 'infinity'))
    AS loads (load_no, landed_before)
