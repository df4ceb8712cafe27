SELECT * FROM (SELECT count(*) - count(COLUMNS(*)) FROM {{training_frame}})
UNPIVOT (null_count FOR frame_column IN (COLUMNS(*)))
WHERE null_count > 0
