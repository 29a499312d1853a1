WITH
-- include: contributors
SELECT * FROM dataset
