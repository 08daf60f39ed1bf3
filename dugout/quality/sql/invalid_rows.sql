-- The quarantine without its JSON records.
-- uses: checked_rows
SELECT table_name, entity_id, season, failed_rules FROM checked_rows WHERE failed_rules <> []
