WITH resolved AS (
    SELECT
        spec_id,
        if(dest_catalog IS NULL OR dest_schema IS NULL, '', dest_catalog || '.' || dest_schema || '.')
            || coalesce(dest_table, table_name) AS destination,
        CASE
            WHEN upper(scd_type) = 'APPEND_ONLY' THEN 'append'
            WHEN ingestion_type IS NOT NULL THEN ingestion_type
            WHEN cursor_field IS NOT NULL THEN 'cdc'
            ELSE 'snapshot'
        END AS mode,
        upper(coalesce(scd_type, 'SCD_TYPE_1')) AS scd,
        coalesce(nullif(key_override, []), primary_keys, []) AS key_columns,
        coalesce(sequence_by, cursor_field) AS sequence_column
    FROM sync_tables
)
SELECT
    *,
    CASE
        WHEN scd NOT IN ('SCD_TYPE_1', 'SCD_TYPE_2', 'APPEND_ONLY') THEN 'bad_scd'
        WHEN mode NOT IN ('snapshot', 'append', 'cdc', 'cdc_with_deletes') THEN 'bad_mode'
        WHEN mode <> 'append' AND key_columns = [] THEN 'no_keys'
        WHEN mode IN ('cdc', 'cdc_with_deletes') AND sequence_column IS NULL THEN 'no_sequence'
    END AS problem
FROM resolved
