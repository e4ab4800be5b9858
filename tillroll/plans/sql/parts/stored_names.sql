stored_names AS (
    SELECT lookup_name, label_id, label_text FROM wh_labels
    UNION ALL
    SELECT 'channels', channel_id, channel_name FROM wh_channels
)
