WITH
-- include: column_verdicts
SELECT * FROM verdicts
