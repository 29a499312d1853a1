WITH
-- include: loaded_exports
SELECT * FROM loaded
