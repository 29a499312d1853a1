WITH
-- include: deliveries
SELECT * EXCLUDE (source, n_deliveries, stored_updated_at),
    CASE
        WHEN stored_updated_at IS NULL THEN 'inserted' WHEN updated_at > stored_updated_at THEN 'updated' ELSE 'kept'
    END AS change_type
FROM newest
