WITH
-- include: deliveries
SELECT id, user_id, created_at, merged_at, author_association, title, updated_at, n_deliveries FROM newest
