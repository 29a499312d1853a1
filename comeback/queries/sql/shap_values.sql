WITH RECURSIVE
-- include: attributions
SELECT * FROM attributions
