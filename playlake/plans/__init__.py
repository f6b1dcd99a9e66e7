"""Runnable jobs over a folder of tables; each takes (spark, tables_dir).

`tables_dir` holds one `<name>.parquet` per table: the main table
`play_lake`, `play_staging`, `lake_marks`, the inbound feeds `feed_csv`,
`feed_xml`, `stream_messages`, and the lookups `channel_regions`,
`video_creators`, `subscribers`, `user_follows`, `royalty_rates`. Jobs that
write (ingest, promotion, reports) keep their lake under the session's
`spark.checkpoint.dir` and return what they wrote.
"""
