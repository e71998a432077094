-- What the sender of each rejected file is told.
-- uses: outcomes
SELECT f.file_id, f.environment, f.file_name, f.landed_at, 'Colonnes manquantes : ' || o.missing_columns AS message
FROM export_files f JOIN outcomes o USING (file_id) WHERE o.outcome = 'rejected'
