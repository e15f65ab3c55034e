"""Jobs over a folder of tables: each takes (spark, tables_dir) and returns a DataFrame.

`tables_dir` holds one `<name>.parquet` per table. Jobs that must leave output behind (tables,
dead letters, models, stream checkpoints) write it under the session's shared checkpoint
folder and return what they wrote.
"""
